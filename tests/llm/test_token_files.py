"""Test token files against the output of running the tokenizer directly on each text."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    prose,
    table,
    tokenizer_path,
    with_conflicting_columns,
)
from vetload.llm.encoding import Encoder, EncodingConfig
from vetload.llm.token_files import ShardReader, read_documents, write_token_files

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
RNG = random.Random(1)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|>x  ́e 12",
    prose(RNG, 400_000),
    *(prose(RNG, n) for n in range(60)),
]


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    "name, by_word, end_id", [(WORD_BPE, True, 1), (BYTE_BPE, False, 70_000)]
)
def test_token_ids_round_trip_in_document_order(spark, tmp_path, name, by_word, end_id):
    docs = with_conflicting_columns(
        corpus(spark, TEXTS).repartition(3), "shard", "start"
    )
    encoding = EncodingConfig.from_file(tokenizer_path(name), end_id, by_word)
    manifest = write_token_files(
        docs, str(tmp_path), encoding, sequence_length=16, shard_bytes=600_000
    )
    actual = (
        read_documents(spark, str(tmp_path), with_ids=True)
        .toArrow()
        .sort_by("start")
        .to_pydict()
    )

    expected = reference_token_ids(name, TEXTS, end_id)
    assert manifest.count() > 2
    assert actual["doc_id"] == list(range(len(TEXTS)))
    assert actual["ids"] == expected
    assert actual["n_tokens"] == [len(ids) for ids in expected]
    assert actual["start"] == [0, *accumulate(actual["n_tokens"])][:-1]
    assert actual["ids_crc32"] == [zlib.crc32(np.array(ids, "<u4")) for ids in expected]


def test_encoding_by_word_matches_tokenizer_on_mixed_unicode_and_after_cache_eviction(
    monkeypatch,
):
    monkeypatch.setattr("vetload.llm.encoding._REMEMBERED_BYTES", 100_000)
    rng = random.Random(3)
    characters = [
        *map(chr, range(0x250)),
        *"\u0301\u030c\u2003\u212aΣςж中😀",
        *"aeJst'.,  " * 60,
        "<|endoftext|>",
    ]
    encoder = Encoder(
        EncodingConfig.from_file(tokenizer_path(WORD_BPE), 1, by_word=True)
    )
    for _ in range(5):
        texts = ["".join(rng.choices(characters, k=200)) for _ in range(200)]
        ids, end_offsets = encoder.documents([text.encode() for text in texts])
        assert [
            chunk.tolist() for chunk in np.split(ids, end_offsets[:-1])
        ] == reference_token_ids(WORD_BPE, texts, 1)


def test_sequences_are_zero_copy_views_and_only_last_is_padded(spark, tmp_path):
    encoding = EncodingConfig.from_file(tokenizer_path(WORD_BPE), 1, by_word=True)
    (entry,) = write_token_files(
        corpus(spark, TEXTS), str(tmp_path), encoding, sequence_length=1000
    ).collect()
    shard = ShardReader(tmp_path / entry.file)
    expected_ids = np.concatenate(reference_token_ids(WORD_BPE, TEXTS, 1))

    assert len(shard) == entry.n_sequences == -(-len(expected_ids) // 1000)
    for index in random.Random(2).sample(range(len(shard) - 1), 50):
        ids, mask = shard[index]
        assert (
            not ids.flags.owndata
            and not ids.flags.writeable
            and mask.true_count == 1000
        )
        np.testing.assert_array_equal(ids, expected_ids[index * 1000 :][:1000])
    ids, mask = shard[-1]
    np.testing.assert_array_equal(
        ids[mask.to_pylist()], expected_ids[(len(shard) - 1) * 1000 :]
    )
    with pytest.raises(IndexError):
        shard[len(shard)]


def test_keeps_duplicates_sorts_null_ids_last_and_ignores_orphan_files(spark, tmp_path):
    docs = table(
        spark,
        "doc_id long, text string",
        [(None, "c"), (5, "a b"), (5, "a b"), (-3, None)],
    )
    encoding = EncodingConfig.from_file(tokenizer_path(WORD_BPE), 1)
    (entry,) = write_token_files(
        docs, str(tmp_path), encoding, sequence_length=3
    ).collect()
    (tmp_path / "shards/000000-lost.arrows").write_bytes(
        (tmp_path / entry.file).read_bytes()[:100]
    )

    rows = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert [row[:3] for row in rows] == [(-3, 0, 1), (5, 1, 3), (5, 4, 3), (None, 7, 2)]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), encoding)


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    encoding = EncodingConfig.from_file(tokenizer_path(WORD_BPE), 1)
    assert write_token_files(corpus(spark, []), str(tmp_path), encoding).isEmpty()
    assert read_documents(spark, str(tmp_path)).collect() == []


def test_by_word_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError, match="word by word"):
        EncodingConfig.from_file(tokenizer_path(BYTE_BPE), 1, by_word=True)
