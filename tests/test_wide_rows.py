"""Generated code for stages that process full-width landing rows stays below the JVM's JIT method size limit."""

import re

import pytest

from tillstar.operators.cleansing import type_sales
from tillstar.operators.dimensions import digest_attributes
from tillstar.plans.landing import read_landing
from tillstar.quality.landing import split_invalid_and_valid
from tillstar.schema import ATTRIBUTE_DIMENSIONS

STAGES = {
    "typed": type_sales,
    "digested": lambda raw: digest_attributes(type_sales(raw), ATTRIBUTE_DIMENSIONS),
    "quarantined": lambda raw: split_invalid_and_valid(raw)[0],
    "accepted": lambda raw: split_invalid_and_valid(raw)[1],
}


@pytest.mark.parametrize("stage", STAGES)
def test_codegen_method_size_stays_below_jit_limit(spark, awkward, capsys, stage):
    STAGES[stage](read_landing(spark, awkward)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )
