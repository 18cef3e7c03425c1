"""The edit-distance join returns the same pairs as a brute-force comparison."""

import random
from itertools import combinations

import pytest

from tests.support import assert_same_rows
from tillstar.operators.similarity import find_near_duplicates

LETTERS = "abn \N{LATIN SMALL LETTER E WITH ACUTE}\N{PAW PRINTS}"


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    current[j] + 1,
                )
            )
        previous = current
    return previous[-1]


def misspelt(rng, text):
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index] + rng.choice(["", *LETTERS]) + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("small_block", [1_000, 2])
def test_near_duplicates_match_brute_force_across_string_lengths(spark, small_block):
    rng = random.Random(6)
    originals = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (1, 3, 10, 26, 27, 28, 29, 30, 31, 60)
    ]
    texts = [misspelt(rng, original) for original in originals for _ in range(14)]
    rows = [
        (key, rng.choice(["x", "x", "x", "y", None]), text)
        for key, text in enumerate(texts)
    ]

    candidate_pairs = (
        (left, right)
        for left, right in combinations(rows, 2)
        if left[1] and left[1] == right[1]
    )
    distances = (
        (left[0], right[0], edit_distance(left[2], right[2]))
        for left, right in candidate_pairs
    )
    df = spark.createDataFrame(
        [*rows, (-1, "x", None)], "key bigint, block string, text string"
    )
    result = find_near_duplicates(df, "key", ["block"], "text", small_block)
    assert_same_rows(result, [pair for pair in distances if pair[2] <= 2])
