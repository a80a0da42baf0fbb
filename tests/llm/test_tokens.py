import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskframe.llm import packing, tokens

ODD = [None, "", " ", "a", "e ́ x́", "don't STOP\x1cnow\x85   z", "<|endoftext|> x<|startoftext|>y",
       "Σας ΟΔΟΣ İstanbul", "\U0001f600\U0001f600 12345 __a_b", "\x0b\x0c tab\tline\r\n", "x" * 5000, "The end., It's. É, A., <|ENDOFTEXT|>. <|endoftext|>, x!, 3. It'S, b.", "été " * 9000]


@pytest.fixture(scope="module")
def whole():
    """Ids of whole texts by the library itself."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_librarys(spark, whole):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for r in tokens.token_counts(docs).collect():
        n = len(whole(ODD[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((ODD[r.doc_id] or "").encode()), n, n > 2048)


def test_small_batches_change_nothing(whole, monkeypatch):
    monkeypatch.setattr(tokens, "ENCODED_WORDS", 3)
    monkeypatch.setattr(tokens.balanced, "__defaults__", (7,))
    found = defaultdict(list)
    for i, ids in tokens.WordTokenizer(tokens.vocabulary()).ids([(t or "").encode() for t in ODD]):
        found[i] += ids.tolist()
    assert [found[i] for i in range(len(ODD))] == [whole(t) for t in ODD]


def test_every_piece_is_packed_once(spark, whole):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD * 2)], "doc_id long, text string, offset int")
    rows = packing.packed_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(ODD * 2):
        ids = np.array([*whole(text), 1], dtype="<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 4096)))
        for r in pieces:
            part = ids[r.start : r.start + r.length]
            assert r.start == 4096 * r.piece and r.length == len(part) and r.ids_crc32 == zlib.crc32(part.tobytes())
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    assert packing.packed_documents(docs.filter("false")).count() == 0


def plain_best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - n)
        else:
            gaps.append(capacity - n)
    return len(gaps)


@pytest.mark.parametrize("seed", range(5))
def test_bulk_rounds_equal_one_by_one_best_fit(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([rng.randint(1, 100), 100, 37, rng.randint(1, 9)]) for _ in range(800)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    sequences = defaultdict(int)
    plan = packing.best_fit(counts, 100).tolist()
    for row, after in zip(plan, [*plan[1:], [0]]):
        length, rank, first, each, offset = row
        end = after[1] if after[0] == length else counts[length]
        for r in range(rank, end):
            sequences[first + (r - rank) // each] += length
    assert sum(sequences.values()) == sum(lengths) and max(sequences.values()) <= 100
    assert len(sequences) == plain_best_fit(lengths, 100)
