"""CSV deliveries: columns found by header name, unreadable records set aside, missing columns refused."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from roadsense.sources.csv_exchange import read_delivery

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                       T.StructField("open", T.BooleanType())])


def test_files_with_their_own_column_order(spark, tmp_path):
    # Made-up files, the second with two corrupt records.
    (tmp_path / "a.csv").write_text(' ID ,Note,OPEN\n1,"a, ""b""\nc",true\n2,"",false\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("open,extra, note,id\ntrue,z, é ,3\n\0,z,\0,4\ntrue,z,5\nfalse,z,n,x6\n", encoding="utf-8")
    found = read_delivery(spark, str(tmp_path), SCHEMA, str(tmp_path / "staged"))
    assert sorted(map(tuple, found.rows.collect())) == [
        (1, 'a, "b"\nc', True), (2, "", False), (3, " é ", True), (4, None, None)]
    assert sorted(r[0] for r in found.quarantined.collect()) == ["false,z,n,x6", "true,z,5"]


def test_a_header_without_a_column_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,open\n1,true\n")
    with pytest.raises(ValueError, match="note"):
        read_delivery(spark, str(tmp_path), SCHEMA, str(tmp_path / "staged"))
