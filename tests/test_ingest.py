"""Loading deliveries: replacement of re-delivered files, quarantine, reruns and restarts."""

from __future__ import annotations

from decimal import Decimal

from tables import LINES_DDL, at

from surveylens.plans.ingest import ingest_deliveries, quarantine_table, survey_table

HEADER = "\t".join(f"col{i}" for i in range(1, 18))


def record(pid: int, income: str = "100", anio: str = "2019") -> str:
    # Made-up survey record in delivery layout: 17 tab-separated fields.
    fields = [str(pid), anio, "1", "9", "901", "1 - Urbana", "1 - Hombre", "40", "1 - Casado(a)",
              "05 - Primaria", "6 - Mestizo", income, "1 - Empleo pleno", "1 - Sector formal",
              "09 - Ocupaciones elementales", "06 - Construcción", "12.5"]
    return "\t".join(fields)


def delivery(name: str, day: int, records: list[str], first_line: int = 1, header: bool = True):
    lines = ([HEADER] if header else []) + records
    return [(name, first_line + i, line, at(day)) for i, line in enumerate(lines)]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINES_DDL)


def table(spark, store):
    return sorted((r.source_file, r.line_no, int(r.id_persona), r.ingreso_laboral) for r in survey_table(spark, store).collect())


def test_load_quarantine_and_report(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    rows = delivery("envio_2019_01_000_0000.tsv", 1, [record(1), record(2, "1.250,00"), record(3) + "\r", "", "9\t9"])
    rows.append(rows[1])  # a repeated identical line counts once
    assert ingest_deliveries(spark, lines_df(spark, rows), store)
    assert table(spark, store) == [("envio_2019_01_000_0000.tsv", 2, 1, 100), ("envio_2019_01_000_0000.tsv", 4, 3, 100)]
    reasons = sorted((r.line_no, r.reason) for r in quarantine_table(spark, store).collect())
    assert reasons == [(3, "bad_number"), (6, "field_count")]
    report = spark.read.parquet(f"{store}/reports").collect()
    assert [(r.lines_read, r.loaded, r.quarantined) for r in report] == [(6, 2, 2)]


def test_rerun_loads_nothing_twice(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    df = lines_df(spark, delivery("a.tsv", 1, [record(1), record(2)]))
    assert ingest_deliveries(spark, df, store)
    assert ingest_deliveries(spark, df, store) is None
    assert len(table(spark, store)) == 2


def test_redelivery_replaces_and_stale_delivery_is_ignored(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    ingest_deliveries(spark, lines_df(spark, delivery("a.tsv", 1, [record(1), record(2)]) + delivery("b.tsv", 1, [record(5)])), store)
    ingest_deliveries(spark, lines_df(spark, delivery("a.tsv", 3, [record(7, "700")])), store)
    assert table(spark, store) == [("a.tsv", 2, 7, 700), ("b.tsv", 2, 5, 100)]
    assert ingest_deliveries(spark, lines_df(spark, delivery("a.tsv", 2, [record(9)])), store) is None
    assert table(spark, store) == [("a.tsv", 2, 7, 700), ("b.tsv", 2, 5, 100)]


def test_latest_delivery_wins_within_one_load(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    rows = delivery("a.tsv", 1, [record(1)]) + delivery("a.tsv", 2, [record(2), record(3)])
    ingest_deliveries(spark, lines_df(spark, rows), store)
    assert [r[2] for r in table(spark, store)] == [2, 3]


def test_delivery_arriving_in_pieces_is_completed_once(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    first = delivery("a.tsv", 1, [record(1)])
    rest = delivery("a.tsv", 1, [record(2)], first_line=3, header=False)
    ingest_deliveries(spark, lines_df(spark, first), store)
    ingest_deliveries(spark, lines_df(spark, first + rest), store)
    assert [r[2] for r in table(spark, store)] == [1, 2]


def test_load_stopped_before_commit_is_invisible_and_redone(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    df = lines_df(spark, delivery("a.tsv", 1, [record(1)]))
    # Rows written by a load that stopped before committing its ledger entry.
    spark.createDataFrame(
        [(Decimal(99), "a.tsv", 2, at(1))], "id_persona DECIMAL(26,0), source_file STRING, line_no BIGINT, received_at TIMESTAMP"
    ).write.parquet(f"{store}/rows/load_id=load-stopped")
    assert ingest_deliveries(spark, df, store)
    assert [r[2] for r in table(spark, store)] == [1]
