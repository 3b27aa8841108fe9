"""Plain single-process versions of the text operators, to compare results with."""

from __future__ import annotations

import hashlib
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ngram_components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    lower = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").translate(lower))
        runs = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)] or [tuple(words)]
        sets[key] = {r for r in runs if r}
    component = {key: key for key in sets}
    for _ in sets:
        before = dict(component)
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= percent * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if component == before:
            break
    return {key: (len(sets[key]), component[key]) for key in sets}


def without_repeats(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for key in sorted(texts):
        words = WORD.findall(texts[key] or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            if run in seen:
                gone[k:k + window] = [True] * window
            seen.add(run)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out[key] = len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out
