"""The text parsers against plain-Python versions of the same rules on generated text."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.functions import parse as P

# Export numbers are plain decimals with ASCII digits: no exponent, no other digits.
_NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$", re.ASCII)


def python_amount(text):
    if text is None:
        return None
    t = text.strip(" ").replace(",", ".")
    if not _NUMBER.match(t):
        return None
    try:
        value = Decimal(t)
    except InvalidOperation:
        return None
    value = value.quantize(Decimal(1).scaleb(-18))
    return value if abs(value) < Decimal(10) ** 20 else None


def python_day(text):
    if text is None:
        return None
    for pattern, fmt in ((r"^\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"^\d{2}/\d{2}/\d{4}", "%d/%m/%Y")):
        m = re.match(pattern, text, re.ASCII)
        if m:
            try:
                return dt.datetime.strptime(m.group(0), fmt).date()
            except ValueError:
                return None
    return None


amount_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ ]?-?[0-9]{1,4}([,.][0-9]{1,3})?[ ]?\Z"),
    st.sampled_from(["", " ", "NaN", "1.234,5", "n/d", "<0.01", "Infinity", "-", ",5", "5,", "0,0"]),
    st.text(alphabet="0123456789,.- eNa", max_size=8),
    st.text(max_size=4),
)
day_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\Z"),
    st.from_regex(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2})?\Z"),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.000Z\Z"),
    st.text(alphabet="0123456789-/: T", max_size=19),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_amount_parser_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r[0] for r in df.select(P.parse_decimal("a")).collect()]
    want = [python_amount(v) for v in values]
    assert got == want, list(zip(values, got, want))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(day_text, min_size=1, max_size=40))
def test_day_parser_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(P.day_of(F.col("d"))).collect()]
    want = [python_day(v) for v in values]
    assert got == want, list(zip(values, got, want))
