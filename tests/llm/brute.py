"""Plain Python versions of the operators, for small tables."""

import hashlib
import re
from collections import Counter

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def without_repeats(texts, window, by_word):
    """Per text: units, removed units, maximal removed runs and the digest of the rest."""
    rows = [WORD.findall((t or "").encode()) if by_word else (t or "").encode() for t in texts]
    key = (lambda u, i: tuple(u[i : i + window])) if by_word else (lambda u, i: u[i : i + window])
    seen = Counter(key(u, i) for u in rows for i in range(len(u) - window + 1))
    out = []
    for u in rows:
        gone = bytearray(len(u))
        for i in range(len(u) - window + 1):
            if seen[key(u, i)] > 1:
                gone[i : i + window] = b"\1" * window
        kept = [u[i : i + 1] if not by_word else u[i] for i in range(len(u)) if not gone[i]]
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        out.append((len(u), sum(gone), runs, hashlib.sha256((b" " if by_word else b"").join(kept)).hexdigest()))
    return out
