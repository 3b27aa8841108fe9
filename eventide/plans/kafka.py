"""Message-log jobs: decoding JSON people records, character and word counts,
reading the text topic, and publishing readings as text messages.

Records carry Kafka's standard columns (``topic, partition, offset, key, value,
timestamp, timestamp_type``), whether they come from a live topic through
Spark's Kafka source or from a table of such records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import (evaluate_once, is_json_object, json_int,
                                        json_string, json_value)
from eventide.functions.text import double_text
from eventide.session import written
from eventide.sources.tables import kafka_records as read_records
from eventide.sources.tables import sensor_readings as read_readings

PEOPLE_TOPIC = "people"
LINES_TOPIC = "lines"
# Word separators of the word count: a space or a comma.
WORD_SEPARATORS = "[ ,]"


def decode_people(records: DataFrame, topic: str = PEOPLE_TOPIC, keep: tuple[str, ...] = ()
                  ) -> tuple[DataFrame, DataFrame]:
    """Decoded ``(partition, offset, name, age)`` and the quarantine of the rest.

    ``keep`` names further record columns that decoded rows keep.

    A value that is null or not one JSON object goes to quarantine with its
    topic, partition and offset.
    """
    r = records.where(F.col("topic") == topic).select(
        "topic", "partition", "offset", "value", *keep, F.col("value").cast("string").alias("__text"))
    parsed = r.select("*", json_value("__text").alias("__v"))
    v = F.col("__v")
    judged = parsed.select("topic", "partition", "offset", "value", *keep,
                           is_json_object(F.col("__text"), v).alias("ok"),
                           json_string(v, "name").alias("name"), json_int(v, "age").alias("age"))
    judged = evaluate_once(judged)
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return (judged.where(ok).select("partition", "offset", "name", "age", *keep),
            judged.where(~ok).select("topic", "partition", "offset", "value"))


def char_count(decoded: DataFrame, column: str = "name") -> DataFrame:
    """Occurrences of every code point in ``column`` (case-sensitive, spaces included)."""
    chars = decoded.select(F.explode(F.split(F.col(column), "")).alias("char"))
    return (chars.where(F.col("char") != "").groupBy("char")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def read_lines_topic(records: DataFrame, topic: str = LINES_TOPIC) -> DataFrame:
    """The text topic as ``(partition, offset, value)`` with values decoded as UTF-8."""
    return records.where(F.col("topic") == topic).select(
        "partition", "offset", F.col("value").cast("string").alias("value"))


def words(text: DataFrame, column: str = "value") -> DataFrame:
    """Lower-cased words split at spaces and commas, empty pieces dropped."""
    w = text.where(F.col(column).isNotNull()).select(
        F.explode(F.split(F.lower(F.col(column)), WORD_SEPARATORS)).alias("word"))
    return w.where(F.col("word") != "")


def word_count(records: DataFrame, topic: str = LINES_TOPIC) -> DataFrame:
    return (words(read_lines_topic(records, topic)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def temperature_messages(readings: DataFrame) -> DataFrame:
    """One text message per reading with a temperature: ``(seq, value)``."""
    return readings.where(F.col("temperature").isNotNull()).select(
        "seq", double_text("temperature").alias("value"))


def as_kafka_messages(messages: DataFrame, value: str = "value",
                      key: str | None = None) -> DataFrame:
    """Rows in the shape Spark's Kafka sink writes: binary ``key`` and ``value``.

    Other columns stay beside them; the sink does not send them.
    """
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return messages.select(*[c for c in messages.columns if c not in (key, value)],
                           k.alias("key"), F.encode(F.col(value), "UTF-8").alias("value"))


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key``/``value`` rows to a topic with Spark's Kafka sink."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               streaming: bool = False) -> DataFrame:
    """Records of a topic with Kafka's standard columns, as a table or a stream."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())


def kafka_people_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """People-topic records decoded into (partition, offset, name, age)."""
    return decode_people(read_records(spark, folder))[0]


def kafka_name_char_count_job(spark, folder):
    """Occurrences of every character in the decoded people names."""
    return char_count(decode_people(read_records(spark, folder))[0])


def kafka_word_count_job(spark, folder):
    """Occurrences of every lower-cased word of the text-lines topic."""
    return word_count(read_records(spark, folder))


def kafka_line_decode_job(spark, folder):
    """The text-lines topic as UTF-8 strings with partition and offset."""
    return read_lines_topic(read_records(spark, folder))


def kafka_temperature_sink_job(spark, folder):
    """Each reading's temperature as a text message value (with its seq).

    The messages are written as a table of keys and values; :func:`write_kafka` sends the same
    rows to a broker.
    """
    sent = written(as_kafka_messages(temperature_messages(read_readings(spark, folder))), "messages")
    return sent.select("seq", F.decode("value", "UTF-8").alias("value"))


# The same results as DuckDB SQL, an independent check used by the tests, over views named kafka_records and sensor_readings.
KAFKA_LINE_DECODE_SQL = """
SELECT "partition", "offset", decode(value) AS value FROM kafka_records WHERE topic = 'lines'
"""

KAFKA_WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(lower(decode(value)), '[ ,]')) AS word
           FROM kafka_records WHERE topic = 'lines' AND value IS NOT NULL)
SELECT word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY word
"""

KAFKA_TEMPERATURE_SINK_SQL = """
SELECT seq, CAST(temperature AS VARCHAR) AS value FROM sensor_readings WHERE temperature IS NOT NULL
"""

KAFKA_PEOPLE_DECODE_SQL = """
WITH p AS (SELECT "partition", "offset", decode(value) AS t FROM kafka_records
           WHERE topic = 'people' AND value IS NOT NULL),
o AS (SELECT *, json_type(t, '$.age') AS atype, t ->> '$.age' AS av FROM p
      WHERE json_valid(t) AND json_type(t) = 'OBJECT')
SELECT "partition", "offset",
  CASE WHEN json_type(t, '$.name') = 'VARCHAR' THEN t ->> '$.name' END AS name,
  CASE WHEN atype IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(av AS INTEGER)
       WHEN atype = 'VARCHAR' AND regexp_full_match(av, '[+-]?[0-9]+') THEN TRY_CAST(av AS INTEGER)
       WHEN atype = 'DOUBLE' THEN TRY_CAST(trunc(CAST(av AS DOUBLE)) AS INTEGER)
  END AS age
FROM o
"""

KAFKA_NAME_CHAR_COUNT_SQL = f"""
WITH d AS ({KAFKA_PEOPLE_DECODE_SQL}),
c AS (SELECT unnest(regexp_split_to_array(name, '')) AS ch FROM d WHERE name IS NOT NULL)
SELECT ch AS "char", count(*) AS occurrences FROM c WHERE ch <> '' GROUP BY ch
"""


def kafka_people_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """People-topic records whose value is null or not one JSON object."""
    return decode_people(read_records(spark, folder))[1].select("topic", "partition", "offset")


KAFKA_PEOPLE_QUARANTINE_SQL = """
SELECT topic, "partition", "offset" FROM kafka_records
WHERE topic = 'people'
  AND CASE WHEN value IS NULL THEN true
           WHEN NOT json_valid(decode(value)) THEN true
           ELSE json_type(decode(value)) <> 'OBJECT' END
"""
