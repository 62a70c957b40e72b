"""Packing: ids against the tokenizer itself, places against the rules of a sequence."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kicksnap.llm.length_packing import WordIds, best_fit_plan, pack_documents


def one_by_one(lengths, capacity):
    """Best fit over single pieces: the number of sequences."""
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= n]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= n
        else:
            free.append(capacity - n)
    return len(free)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30), max_size=12))
def test_plan_equals_best_fit_of_single_pieces(counts):
    content, ranks = defaultdict(list), defaultdict(list)
    for length, rank, pieces, each, first, offset in best_fit_plan(counts, 20):
        for nth in range(pieces):
            content[first + nth // each].append((offset + nth % each * length, length))
            ranks[length].append(rank + nth)
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    for parts in content.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 20
    assert len(content) == one_by_one([n for n, c in counts.items() for _ in range(c)], 20)


def test_ids_and_places(spark):
    """Invented texts, with marks that combine, special tokens in the text and very long words."""
    rng = random.Random(3)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \t\n", "It's 42 ́x é ÉTÉ ok", "a<|endoftext|>b <|startoftext|>", "\x1c x\x00y", "z" * 9000]
    texts += [" ".join("".join(rng.choice("abcdefgh'é1,") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(1, 1500))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, length string, piece string")
    rows = pack_documents(docs).collect()
    encoder, by_doc, by_sequence = Tokenizer.from_file(file), defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want = [(k, a, len(ids[a : a + 2048]), zlib.crc32(ids[a : a + 2048].tobytes())) for k, a in enumerate(range(0, len(ids), 2048))]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[i]] == want
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(r.length for r in parts[:k]) for k in range(len(parts))]
        assert sum(r.length for r in parts) <= 2048
    assert len(by_sequence) == one_by_one([r.length for r in rows], 2048)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    rows = pack_documents(docs, with_ids=True).collect()
    assert len(rows) == 4 and len({r.sequence_id for r in rows}) == 1 and len({r.offset for r in rows}) == 4
    assert all(r.ids[-1] == 0 and len(r.ids) == r.length for r in rows)
    assert pack_documents(docs.limit(0)).count() == 0


def test_words_encoded_together_keep_their_own_ids():
    """Odd words, made up: each gets the ids that it has alone."""
    words = ["́b", " ", "ȩ́", "İx", "<|endoftext|>", "한", "'s", "‍", "x" * 3000, "a", "\U0001f468‍\U0001f469"] * 70
    ids = WordIds(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ids.learn(np.arange(len(words), dtype=np.uint64), words)
    for i, word in enumerate(words):
        assert ids.ids[ids.starts[i] : ids.starts[i + 1]].tolist() == ids.encoder.encode(word, add_special_tokens=False).ids
