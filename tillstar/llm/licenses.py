"""Licence detection: find SPDX tags and notice phrases in a single Aho-Corasick pass over the words of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    flatten,
    lit,
    sort_array,
)

from tillstar.llm.batches import make_text_udf
from tillstar.llm.columns import with_struct_fields
from tillstar.llm.license_terms import (
    MalformedExpressionError,
    LicenseTerms,
    evaluate_expression,
    get_license_terms,
)
from tillstar.llm.words import FOLD_ASCII

SPDX_TAG = "spdx license identifier"

# Maps licence notice phrases (lowercase, without punctuation) to licence labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PHRASES = {
    **BASE_PHRASES,
    "under the mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license 2 0": "apache-2",
    "apache org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "under the isc license": "isc",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "eclipse public license 2 0": "epl-2",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl-3",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0-1",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

_NOTICE = pa.struct(
    {
        "phrase": pa.string(),
        "word": pa.int64(),
        "expression": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_NOTICE)})
_AFTER_TAG = re.compile(r"""[ \t:="']*""")


def _hits(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[tuple[int, str]]:
    """Yield (starting word offset, phrase) for each phrase match in `words`."""
    padded_text = f" {b' '.join(words).decode()} "
    prev_end = word_count = 0
    for match_end, phrase in automaton.iter(padded_text):
        word_count += padded_text.count(" ", prev_end, match_end)
        prev_end = match_end
        yield word_count - len(phrase.split(" ")), phrase


def _parse_spdx_tags(
    text: bytes, tag_word_offsets: list[int]
) -> Iterator[LicenseTerms]:
    """Yield the terms of the expression after each SPDX tag, parsed from the raw text because punctuation matters."""
    in_word = np.frombuffer(text.translate(FOLD_ASCII) + b" ", np.uint8) != ord(" ")
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    decoded = text.decode("latin-1")
    for offset in tag_word_offsets:
        try:
            yield evaluate_expression(
                decoded,
                _AFTER_TAG.match(
                    decoded, word_ends[offset + SPDX_TAG.count(" ")]
                ).end(),
            )
        except MalformedExpressionError:
            yield get_license_terms("malformed-expression")


def _scan(
    text: bytes, automaton: ahocorasick.Automaton, phrases: Mapping[str, str]
) -> tuple[int, list[tuple]]:
    words = text.translate(FOLD_ASCII).split()
    hits = sorted(_hits(automaton, words))
    spdx_terms = _parse_spdx_tags(
        text, [offset for offset, phrase in hits if phrase == SPDX_TAG]
    )
    return len(words), [
        (
            phrase,
            offset,
            *(
                next(spdx_terms)
                if phrase == SPDX_TAG
                else get_license_terms(phrases[phrase])
            ),
        )
        for offset, phrase in hits
    ]


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Find the licences that each text declares.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds:

    - `n_words`: the word count.
    - `notices`: every phrase or SPDX tag match, including overlaps, sorted by `word` (a zero-based offset)
      and then `phrase`, with its `expression`, `labels` and `restriction`.
    - `licenses`: the sorted, distinct labels of the notices.
    - `restriction`: their highest score, from 0 (no licence or no conditions) to 1 (all rights reserved).
      "All rights reserved" alongside a licence is treated as its copyright line, so the licence takes precedence.

    A tag that cannot be parsed is labelled `malformed-expression`. Null and empty texts have no words
    and no notices. Each row is scanned independently, so duplicate rows get identical results.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (SPDX_TAG, *phrases):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [
            _scan(text, automaton, phrases)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    notices = col("notices")
    grants = F.filter(
        notices, lambda notice: notice["expression"] != "all-rights-reserved"
    )
    max_restrictions = (array_max(group["restriction"]) for group in (grants, notices))
    return with_struct_fields(
        docs, make_text_udf(scan_batch, _SCAN)("text")
    ).withColumns(
        {
            "licenses": sort_array(array_distinct(flatten(notices["labels"]))),
            "restriction": coalesce(*max_restrictions, lit(0.0)),
        }
    )
