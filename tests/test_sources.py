"""The permissive, positional reader of tab-delimited survey files."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylens.functions.parsing import plain_decimal, split_fields, strip_carriage_return, typed_fields
from surveylens.schema import SURVEY_SCHEMA
from surveylens.sources.delimited import read_survey, write_survey

SCHEMA = T.StructType(
    [
        T.StructField("id", T.DecimalType(26, 0)),
        T.StructField("x", T.IntegerType()),
        T.StructField("t", T.StringType()),
    ]
)


def test_dirty_text_file_reads_permissively_by_position(spark, scratch_dir):
    # Made-up rows: a header with wrong names, then deliberately malformed fields.
    text = "\n".join(
        [
            "alpha\tbeta\tgamma",
            "12345678901234567890123456\t7\tIndígena Ñandú",
            "2\t\t",
            "3\t12.5\tc",
            "4",
            "5\t6\tf\textra",
        ]
    )
    path = Path(scratch_dir) / "dirty.tsv"
    path.write_text(text + "\n", encoding="utf-8")
    rows = read_survey(spark, str(path), schema=SCHEMA).collect()
    assert len(rows) == 5
    assert rows[0].id == Decimal("12345678901234567890123456")
    assert rows[0].t == "Indígena Ñandú"
    assert [r.x for r in rows] == [7, None, None, None, 6]
    assert rows[4].t == "f"


def test_survey_round_trip_through_delimited_text(spark, scratch_dir):
    rows = [
        (Decimal("18821422264710450408486813"), 2015, 1, 6, 602, "1 - Urbana", "2 - Mujer", 99,
         "2 - Separado(a)", "09 - Superior universitario", "6 - Mestizo", 270, "6 - Empleo no clasificado",
         "1 - Sector formal", "04 - Empl. de oficina y atención al público", "03 - Industrias manufactureras", 203.1525),
        # Every field NULL but the id: a line of only tabs would be a blank line in this format.
        (Decimal("7"),) + (None,) * 16,
    ]
    df = spark.createDataFrame(rows, SURVEY_SCHEMA)
    out = f"{scratch_dir}/survey_text"
    write_survey(df, out)
    back = read_survey(spark, out)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_files_read_like_delivered_lines(spark, scratch_dir):
    """Malformed fields, odd line ends and missing or extra fields mean the same in both."""
    good = ["7", "2019", "3", "9", "901", "1 - Urbana", "1 - Hombre", "40", "a", "b", "c", "450", "d", "e", "f", "g", "12.5"]
    # Deliberately corrupted values.
    odd = ["12.5", "1,250", "1e3", "NaN", "+5", "450\r", "450\u0085", "450\u2028", " 450", "-7", "000120", '"q"', ""]
    lines = ["\t".join(good), "\t".join(good) + "\r", "\t".join(good) + "\r\r", "\t".join(good[:14]) + "\r", "\t".join([*good, "note"]), ""]
    lines += ["\t".join([*good[:k], value, *good[k + 1 :]]) for k in (0, 3, 5, 11, 16) for value in odd]
    path = Path(scratch_dir) / "lines.tsv"
    path.write_text("\n".join(["header", *lines]) + "\n", encoding="utf-8", newline="")
    table = spark.createDataFrame([(x,) for x in lines if x], "line STRING")
    wanted = table.select(*typed_fields(split_fields(strip_carriage_return(F.col("line"))))).collect()
    assert sorted(read_survey(spark, str(path)).collect(), key=repr) == sorted(wanted, key=repr)
    incomes = [r.ingreso_laboral for r in wanted[-39:-13]]
    assert incomes[13:] == [None] * 9 + [-7, 120, None, None]


def test_doubles_are_written_without_exponent(spark):
    values = {12345678.9: "12345678.9", 0.0001: "0.0001", 1e7: "10000000.0", -2.5e-5: "-0.000025", 203.1525: "203.1525",
              1.5e22: "15000000000000000000000.0", 123456789012.25: "123456789012.25"}
    rows = spark.createDataFrame([(v,) for v in values], "x DOUBLE").select("x", plain_decimal(F.col("x")).alias("t")).collect()
    assert {r.x: r.t for r in rows} == values
