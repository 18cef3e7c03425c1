"""Customer matching assigns the same master keys as brute-force pairwise scoring. All customer data is synthetic."""

import math
import random
from collections import Counter
from functools import cache
from itertools import combinations
from string import ascii_lowercase

from tests.support import collect_tuples, write_tables
from tillstar.models.matching import (
    FALSE_MATCH_PROBABILITY,
    MISSPELLING_BITS,
    PERSONAL_EMAIL_BITS,
    PERSONAL_FIELDS,
    assign_master_keys,
)
from tillstar.quality.customers import MAX_ACCOUNTS_PER_EMAIL
from tillstar.schema import CUSTOMERS
from tillstar.sources.star import Star

FIRST, LAST, AGE, EMAIL, COUNTRY, POSTCODE, PET_TYPE, PET_NAME, BREED = FIELDS = (
    CUSTOMERS.attributes
)


@cache
def is_slip(one, other):
    distances = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        previous, distances = distances, [i]
        for j, other_char in enumerate(other):
            distances.append(
                min(
                    previous[j] + (char != other_char),
                    previous[j + 1] + 1,
                    distances[j] + 1,
                )
            )
    return distances[-1] <= min(2, len(one) // 3, len(other) // 3)


def normalize_attributes(row):
    normalized = {
        name: "".join(c for c in str(row[name]).lower() if c.isalnum() or c == "@")
        for name in FIELDS
    }
    return {
        name: value
        for name, value in normalized.items()
        if row[name] is not None and value not in ("", "null")
    }


def brute_force_master_ids(customers_df):
    rows = {
        row[CUSTOMERS.key]: normalize_attributes(row) for row in customers_df.collect()
    }
    weights = {
        (name, value): math.log2(len(rows) / count)
        + PERSONAL_EMAIL_BITS * (name == EMAIL and count <= MAX_ACCOUNTS_PER_EMAIL)
        for (name, value), count in Counter(
            item for row in rows.values() for item in row.items()
        ).items()
    }
    masters, threshold = {key: key for key in rows}, math.log2(
        len(rows) / FALSE_MATCH_PROBABILITY
    )
    for (key_a, a), (key_b, b) in combinations(rows.items(), 2):
        scores = {
            name: weights[name, value]
            for name, value in a.items()
            if b.get(name) == value
        }
        ages_differ = AGE in a and AGE in b and abs(int(a[AGE]) - int(b[AGE])) > 3
        if not (ages_differ or EMAIL in a and EMAIL in b and a[EMAIL] != b[EMAIL]):
            for name in (FIRST, LAST):
                if (
                    name in a
                    and name in b
                    and name not in scores
                    and is_slip(a[name], b[name])
                ):
                    scores[name] = max(
                        0,
                        min(weights[name, a[name]], weights[name, b[name]])
                        - MISSPELLING_BITS,
                    )
        if (
            sum(scores.values()) >= threshold
            and scores.keys() & PERSONAL_FIELDS
            and masters[key_a] != masters[key_b]
        ):
            min_master, max_master = sorted((masters[key_a], masters[key_b]))
            masters = {
                key: min_master if master == max_master else master
                for key, master in masters.items()
            }
    return masters


def random_customer(rng):
    attributes = {
        name: "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8)))
        for name in FIELDS
    }
    return attributes | {
        AGE: rng.randint(30, 37),
        COUNTRY: rng.choice("abcde"),
        PET_TYPE: rng.choice("ab"),
    }


def stored(spark, folder, rows):
    write_tables(
        folder,
        mart_customers=[row | {CUSTOMERS.key: key} for key, row in enumerate(rows)],
    )
    return Star(spark, folder).dimension(CUSTOMERS)


def test_master_keys_match_brute_force_with_nulls_typos_and_large_block(
    spark, tmp_path, many_partitions
):
    rng = random.Random(0)

    def add_noise(row):
        row = row | {AGE: row[AGE] + rng.choice([0, 0, 3, 4])}
        for name in (FIRST, FIRST, LAST, LAST, EMAIL, POSTCODE, PET_NAME):
            if rng.random() < 0.35:
                index = rng.randrange(len(row[name]))
                row[name] = (
                    row[name][:index]
                    + rng.choice(["", "x", "xy"])
                    + row[name][index + 1 :]
                )
        return {name: value for name, value in row.items() if rng.random() > 0.25}

    household = {LAST: "Quarrington", POSTCODE: "Z9 9ZZ", EMAIL: "none@mail.example"}
    base_customers = [
        random_customer(rng) | (household if i < 50 else {}) for i in range(200)
    ]
    rows = [add_noise(row) for row in base_customers * 4 + base_customers[-1:] * 100]
    rng.shuffle(rows)
    customers_df = stored(spark, tmp_path, rows)
    expected = brute_force_master_ids(customers_df)
    assert len(base_customers) < len(set(expected.values())) < len(rows) - 100
    assert dict(collect_tuples(assign_master_keys(customers_df))) == expected


def test_any_sufficient_field_combination_matches_among_many_unrelated_rows(
    spark, tmp_path
):
    rng = random.Random(1)
    sparse_fields = {FIRST: "Ottilie", AGE: 91, COUNTRY: "Peru", BREED: "Korat"}
    household_fields = {
        LAST: "Vexley",
        POSTCODE: "Y8 8YY",
        PET_NAME: "Zibeline",
        BREED: "Sokoke",
    }
    pet_fields = {COUNTRY: "Chad", PET_NAME: "Quibble"}
    common_fields = {LAST: "Smith", POSTCODE: "Z9 9ZZ"}
    distinctive_fields = common_fields | {AGE: 92, COUNTRY: "Fiji", BREED: "Lykoi"}
    rows = [
        sparse_fields | {EMAIL: "one@mail.example"},
        sparse_fields | {EMAIL: "other@mail.example"},
        household_fields | {AGE: 30},
        household_fields | {AGE: 30},
        household_fields | {AGE: 60},
        pet_fields | {FIRST: "Barnaby", LAST: "Thistlewod"},
        pet_fields | {FIRST: "Barnabe", LAST: "Thistlewood"},
        distinctive_fields | {FIRST: "Catherine"},
        distinctive_fields | {FIRST: "Katherine"},
    ]
    unrelated_rows = [
        random_customer(rng) | common_fields | {PET_NAME: None} for _ in range(2_000)
    ]
    master_keys = dict(
        collect_tuples(
            assign_master_keys(stored(spark, tmp_path, rows + unrelated_rows))
        )
    )
    assert [master_keys[key] for key in range(len(rows))] == [0, 0, 2, 2, 4, 5, 5, 7, 7]
