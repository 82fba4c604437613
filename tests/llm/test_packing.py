import math
import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tripflow.llm.packing import assemble_sequences, pack_pieces
from tripflow.llm.packing_plan import Knapsack, plan_sequences, round_solution
from tripflow.llm.tokenization import (
    ID_TYPE,
    WordEncoder,
    splits_at_spaces,
    token_pieces,
)
from tripflow.operators.frames import create_small_frame


def lengths(spark, values):
    return create_small_frame(spark, [(value,) for value in values], {"length": "int"})


def test_knapsack_maximises_total_value():
    knapsack = Knapsack(np.array([0, 0, 0, 3.5, 5, 0, 0, 9, 0, 0, 0, 0]))
    assert knapsack.values == [0, 0, 0, 3.5, 5, 5, 7, 9, 10, 10.5, 12.5, 14]
    assert [sorted(knapsack.contents(capacity)) for capacity in (2, 5, 9, 11)] == [
        [],
        [4],
        [3] * 3,
        [4, 7],
    ]


@pytest.mark.parametrize("copies", [1, 10**9])
def test_plan_packs_every_piece_once_with_near_optimal_sequence_count(copies):
    rng = random.Random(6)
    length_counts = Counter(
        min(256, math.ceil(rng.lognormvariate(4, 0.8))) for _ in range(3000)
    )
    histogram = {length: count * copies for length, count in length_counts.items()}
    plan = plan_sequences(histogram, 256)
    packed_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert sum(configuration) <= 256
        for length in configuration:
            packed_counts[length] += n_sequences
    assert packed_counts == histogram
    assert (
        plan.total() <= 1.003 * sum(length * n for length, n in histogram.items()) / 256
    )


def test_linear_program_beats_best_fit_on_adversarial_input():
    # 51 + 26 + 23 and 27 + 27 + 23 + 23 fill 900 sequences exactly.
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert round_solution({}, histogram, 100).total() == 1100
    assert plan_sequences(histogram, 100).total() <= 909


def test_per_word_tokenization_matches_full_text_tokenization(tokenizer_file):
    rng = random.Random(7)
    parts = [*"  \n\n\t\r'sa1.é😀\x00\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000"]
    parts += ["'ll", "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = WordEncoder(tokenizer.to_str(), slot_bits=6, pool_size=3000)
    for _ in range(60):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(30)]
        ids, bounds = encoder.encode([text.encode() for text in texts])
        actual = [ids[start:end].tolist() for start, end in pairwise(bounds)]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize(
    "name, by_word", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_file, name, by_word
):
    tokenizer_path = Path(tokenizer_file).with_name(name)
    assert splits_at_spaces(tokenizer_path.read_text("utf-8")) == by_word
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        random_text(9000, 1),
        *(random_text(n, n) for n in range(40)),
    ]
    records = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    pieces_df = token_pieces(
        with_conflicting_columns(documents(spark, records)),
        str(tokenizer_path),
        64,
        end_id=0,
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))

    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = Counter()
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        bounds = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected.update(
            (doc_id, n, start, *ids[start:end])
            for n, (start, end) in enumerate(pairwise(bounds))
        )
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *ids[row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
        for ids in [np.frombuffer(sequences[row.sequence_id], ID_TYPE)]
    )
    assert actual == expected
    assert max(map(len, sequences.values())) == 64 * ID_TYPE.itemsize


def test_packs_skewed_piece_lengths_without_gaps(spark):
    packed_df = pack_pieces(
        with_conflicting_columns(lengths(spark, [3] * 900 + [4] * 450 + [10] * 50)), 10
    )
    sequences = {}
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences.setdefault(sequence_id, []).append((offset, length))
    assert list(sequences) == list(range(500))
    for pieces in sequences.values():
        offsets, sizes = zip(*pieces)
        assert [*offsets, 10] == list(accumulate(sizes, initial=0))


def test_leaves_empty_pieces_unassigned_and_rejects_oversized_pieces(spark):
    assert pack_pieces(lengths(spark, []), 10).isEmpty()
    packed_df = pack_pieces(lengths(spark, [None, 0, 5]), 10)
    assert rows(packed_df) == [(0, None, None), (5, 0, 0), (None, None, None)]
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(lengths(spark, [11]), 10)
