"""Randomised round trips of the flattening and workbook codecs."""

import datetime as dt
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crmlens.functions import xlsx

names = st.text(alphabet=string.ascii_letters, min_size=1, max_size=6)
cell = st.one_of(
    st.none(),
    st.integers(min_value=-10**12, max_value=10**12),
    st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Cn", "Co")), max_size=20),
    st.booleans(),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(cell, min_size=3, max_size=3), max_size=20))
def test_workbook_round_trip(rows):
    header = ["a", "b", "c"]
    back = list(xlsx.read_sheet_rows(xlsx.encode_workbook({"S": (header, rows)}), "S"))
    assert back[0] == header
    for original, got in zip(rows, back[1:]):
        want = [None if v is None else ("true" if v is True else "false" if v is False else str(v)) for v in original]
        while want and want[-1] is None:
            want.pop()
        assert got == want
    assert len(back) == len(rows) + 1


def _schema(draw_depth, draw):
    fields, used = [], set()
    for _ in range(draw(st.integers(1, 3))):
        name = draw(names.filter(lambda n: n.lower() not in used and n.lower() != "attributes"))
        used.add(name.lower())
        if draw_depth > 0 and draw(st.booleans()):
            fields.append(StructField(name, _schema(draw_depth - 1, draw)))
        else:
            fields.append(StructField(name, draw(st.sampled_from([StringType(), LongType()]))))
    if draw(st.booleans()):
        fields.insert(0, StructField("attributes", StructType([StructField("type", StringType())])))
    return StructType(fields)


@st.composite
def schemas(draw):
    return _schema(2, draw)
