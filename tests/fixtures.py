"""Small inputs written out by hand from worked examples, with their expected results."""

from __future__ import annotations

# Lateness trace A: (id number, seconds after 1547718000, temperature), in arrival order.
TRACE_A_BASE = 1547718000
TRACE_A = [
    (1, 199, 35.8), (6, 201, 15.4), (7, 202, 6.7), (7, 202, 6.7), (10, 205, 38.1),
    (1, 206, 32.0), (1, 208, 36.2), (1, 210, 29.7), (1, 213, 30.9), (1, 212, 28.1),
    (1, 225, 29.0), (1, 228, 32.3), (1, 213, 19.5), (1, 215, 27.6), (1, 206, 3.0),
    (1, 285, 28.0), (1, 218, 24.4), (1, 288, 30.0), (1, 219, 23.0), (1, 224, 10.0),
    (1, 225, 12.0),
]
# Emissions of trace A: (emit seq or None for the end-of-input flush, id number,
# window start offset, min time offset, min temperature, is_correction).
TRACE_A_EMISSIONS = [
    (9, 1, 195, 199, 32.0, False), (9, 6, 195, 201, 15.4, False),
    (9, 7, 195, 202, 6.7, False), (9, 10, 195, 205, 38.1, False),
    (12, 1, 210, 210, 28.1, False), (13, 1, 210, 210, 19.5, True),
    (14, 1, 210, 210, 19.5, True), (15, 1, 195, 199, 3.0, True),
    (16, 1, 225, 225, 29.0, False), (17, 1, 210, 210, 19.5, True),
    (21, 1, 225, 225, 12.0, True), (None, 1, 285, 285, 28.0, False),
]
TRACE_A_LATE = [19, 20]

# Lateness trace B: rows 39..64, seconds after 1622450400.
TRACE_B_BASE = 1622450400
TRACE_B = [
    (1, 0, 35.8), (6, 2, 15.4), (7, 3, 6.7), (7, 3, 6.7), (10, 6, 38.1),
    (1, 8, 32.0), (1, 10, 36.2), (1, 12, 29.7), (1, 15, 30.9), (1, 14, 28.1),
    (1, 27, 29.0), (1, 30, 32.3), (1, 15, 19.5), (1, 17, 27.6), (1, 8, 3.0),
    (10, 5, 36.0), (1, 87, 28.0), (10, 6, 35.0), (10, 25, 35.0), (1, 20, 24.4),
    (1, 31, 30.0), (1, 21, 23.0), (1, 26, 10.0), (1, 27, 12.0), (1, 15, 12.0),
    (1, 14, 12.0),
]
TRACE_B_FIRST_SEQ = 39
TRACE_B_EMISSIONS = [
    (49, 1, 0, 0, 28.1, False), (49, 6, 0, 2, 15.4, False), (49, 7, 0, 3, 6.7, False),
    (49, 10, 0, 6, 38.1, False), (53, 1, 0, 0, 3.0, True), (54, 10, 0, 5, 36.0, True),
    (55, 1, 15, 15, 19.5, False), (55, 1, 30, 30, 32.3, False),
    (57, 10, 15, 25, 35.0, True), (58, 1, 15, 15, 19.5, True), (59, 1, 30, 30, 30.0, True),
    (60, 1, 15, 15, 19.5, True), (61, 1, 15, 15, 10.0, True), (62, 1, 15, 15, 10.0, True),
    (63, 1, 15, 15, 10.0, True), (None, 1, 75, 87, 28.0, False),
]
TRACE_B_LATE = [56, 64]

# Sensor readings: trace A with the fourth reading at 16.7.
SENSOR_TABLE = [r if i != 3 else (7, 202, 16.7) for i, r in enumerate(TRACE_A)]

# Sliding-window trace: (id number, seconds after 1622450400), space separated in its source.
SLIDING_BASE = 1622450400
SLIDING = [(1, 0), (1, 2), (1, 3), (1, 0), (1, 2), (1, 2), (2, 2), (3, 2), (1, 6), (1, 3),
           (2, 8), (2, 9)]
# (id number, window end offset) -> timestamps offsets, in arrival order
SLIDING_LISTS = {
    (1, 1): [0], (1, 2): [0], (1, 3): [2, 2, 2], (2, 3): [2], (3, 3): [2],
    (1, 4): [2, 3, 2, 2], (2, 4): [2], (3, 4): [2], (1, 5): [3], (1, 7): [6], (1, 8): [6],
    (2, 9): [8], (2, 10): [8, 9], (2, 11): [9],
}
SLIDING_LATE = [4, 10]

# Click log sample: all views at one second.
CLICK_TIME = 1511658000
CLICK_ITEMS = [1715, 1715, 1715, 1715, 942195, 942195, 1162383, 176722, 1256540, 4625350,
               534083]

# Rising alarm cases: readings (clock, temperature) -> alarm times, 10 s interval.
RISING_CASES = [
    ([(0, 5.0)], [10]),
    ([(0, -5.0)], []),
    ([(0, 5.0), (4, 5.0), (8, 6.0)], [10]),
    ([(0, 5.0), (4, 4.0), (6, 7.0)], [16]),
    ([(0, 5.0), (9, 6.0), (12, 7.0)], [10, 22]),
    ([(0, 5.0), (10, 4.0)], [10]),
]
