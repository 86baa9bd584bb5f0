"""The regex form of a LIKE pattern selects exactly the rows LIKE selects."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortcast.functions.text import like_as_regex, matches_like
from cohortcast.sources.local import local_frame

PATTERNS = ["%PRODUCTO_MARCA%", "PRODUCTO%", "%MARCA", "P_O%", "%", "", "_", "a\\%b%", "%\\_x%", "%a%b%", "%.*%", "%(?%"]

# Made-up product descriptions, including line breaks and regex metacharacters.
ALPHABET = st.sampled_from(list("PRODUCTOMARCApm _-%.*?()\\\n\té"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=40))
def test_regex_equals_like(spark, values):
    rows = [(v,) for v in values] + [(None,), ("PRODUCTO\\nMARCA",), ("PRODUCTO_MARCA",), ("xPRODUCTO MARCAy",)]
    df = local_frame(spark, rows, "product string")
    exprs = []
    for i, p in enumerate(PATTERNS):
        exprs += [F.col("product").like(p).alias(f"l{i}"), matches_like("product", p).alias(f"r{i}")]
    for r in df.select(*exprs).collect():
        for i in range(len(PATTERNS)):
            assert r[f"l{i}"] == r[f"r{i}"], (PATTERNS[i], like_as_regex(PATTERNS[i]))
