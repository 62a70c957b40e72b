"""Long words made so that plain rolling sums of their bytes agree (made up for the test)."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kicksnap.llm.graph_dedup import remove_repeats
from kicksnap.llm.length_packing import pack_documents
from kicksnap.llm.ngram_join import link_documents


def twins():
    """A word of a and b by the parity of the bits of each letter's place, and the same with both swapped."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    return word, word.translate(str.maketrans("ab", "ba"))


@pytest.fixture
def frame(spark):
    return lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_different_words_are_not_linked(frame):
    assert [r.component_id for r in link_documents(frame(twins()), 3, 90).orderBy("doc_id").collect()] == [0, 1]


def test_windows_that_differ_in_one_word_stay(frame):
    rest = " ".join(f"w{i}" for i in range(34))
    out = remove_repeats(frame([f"{word} {rest}" for word in twins()]), 35, with_text=False).collect()
    assert [r.n_removed for r in out] == [0, 0]


def test_each_word_gets_its_own_ids(frame, tmp_path):
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import WhitespaceSplit

    one, other = twins()
    made = Tokenizer(WordLevel({one: 5, other: 6, "?": 1}, unk_token="?"))
    made.pre_tokenizer = WhitespaceSplit()
    made.save(str(tmp_path / "words.json"))
    out = pack_documents(frame([one, other]), str(tmp_path / "words.json")).orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in out] == [zlib.crc32(np.array([i, 0], "<u4").tobytes()) for i in (5, 6)]
