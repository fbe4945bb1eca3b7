"""Tests for the Hilbert curve and for lossless packing of token IDs into sequences."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lotfolio.llm.frames import resolve_tokenizer_path
from lotfolio.llm.hilbert import compute_hilbert_keys
from lotfolio.llm.packing import assemble_sequences, pack_documents
from lotfolio.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)


def encode_with_eos(tokenizer, text):
    return (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


def sort_and_validate_pieces(pieces, sequence_length):
    """Return the pieces in order, asserting that they are contiguous and never cross a sequence boundary."""
    pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


@pytest.mark.parametrize("dimensions, bits", [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packing_round_trips_every_document_exactly_once(spark, name):
    rng = random.Random(5)
    path = resolve_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        "lone \0 nul",
        *(random_text(rng, rng.randint(1, 90)) for _ in range(40)),
    ]
    texts += [
        "".join(rng.choices("aBsÀàíßÿ×   .,!%'<|7\u0301", k=3000)),
        "Ends<|endoftext|> <|ENDOFTEXT|>",
    ]
    rows = [*enumerate(texts), *[(7, texts[7])] * 30, (None, "no id")]
    rebuilt_docs = []
    for piece in sort_and_validate_pieces(
        pack_documents(with_clashing_columns(make_documents(spark, rows)), path, 64), 64
    ):
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(rebuilt_docs[-1][2])
        rebuilt_docs[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(path)
    expected = [(doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows]
    assert Counter(
        (doc_id, tuple(ids))
        for doc_id, n_tokens, ids in rebuilt_docs
        if n_tokens == len(ids)
    ) == Counter(expected)


def test_query_checksums_match_tokenizer_on_sample_data(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ids_by_doc = {
        row["doc_id"]: np.array(encode_with_eos(tokenizer, row["text"]), "<u4")
        for row in rows
    }
    pieces = sort_and_validate_pieces(packed_pieces(spark, sample_dir), 2048)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_packing_clusters_documents_by_topic(spark):
    rng = random.Random(6)
    topics = [
        "cat dog fish bird",
        "red green blue pink",
        "one two three four",
        "sun moon star sky",
    ]
    rows = [
        (n, " ".join(rng.choices(topics[n % 4].split(), k=200))) for n in range(200)
    ]
    pieces = sort_and_validate_pieces(
        pack_documents(
            make_documents(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER)
        ),
        2048,
    )
    topic_order = [piece.doc_id % 4 for piece in pieces if piece.start == 0]
    assert sum(left == right for left, right in pairwise(topic_order)) > 0.9 * len(
        topic_order
    )


@pytest.mark.parametrize("n_words, last_size", [(11, 4), (12, 8)])
def test_pads_only_last_sequence_up_to_power_of_two(spark, n_words, last_size):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = pack_documents(make_documents(spark, [(1, "cat " * n_words)]), path, 8)
    first, last = (
        row.ids
        for row in assemble_sequences(pieces, 8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    ids = encode_with_eos(Tokenizer.from_file(path), "cat " * n_words)
    assert np.frombuffer(first + last, "<u4").tolist() == [
        *ids,
        *[9] * (8 + last_size - len(ids)),
    ]


def test_empty_table(spark):
    assert (
        pack_documents(
            make_documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        ).collect()
        == []
    )
