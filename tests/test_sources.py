"""Reading the export as CSV with the provider's headers gives the same typed rows as Parquet."""

import os

import pytest

from compare import assert_same_rows, data_dir, rows_of_spark
from epitally.plans import jobs
from epitally.sources.enrollments import read_enrollments, read_raw_enrollments
from epitally.sources.headers import EXPORT_HEADERS, ROSTER_HEADERS
from epitally.sources.roster import read_chronic_roster


def test_csv_export_with_provider_headers(spark, tmp_path):
    src = os.path.join(data_dir("sf0.001"), "enrollments.parquet")
    raw = read_raw_enrollments(spark, src)
    back_to_headers = {v: k for k, v in EXPORT_HEADERS.items()}
    out = str(tmp_path / "export")
    (raw.withColumnsRenamed(back_to_headers).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("emptyValue", "").csv(out))
    from_csv = read_enrollments(spark, out, fmt="csv")
    from_parquet = read_enrollments(spark, src)
    assert from_csv.columns == from_parquet.columns
    assert_same_rows(rows_of_spark(from_csv), rows_of_spark(from_parquet))


def test_csv_quotes_commas_and_tokens(spark, tmp_path):
    # Made-up rows: a doubled quote, a quoted comma, junk date tokens.
    path = tmp_path / "tiny.csv"
    header = ",".join(f'"{h}"' for h in EXPORT_HEADERS)
    cells = {h: "" for h in EXPORT_HEADERS}
    cells.update({"Case Number": "7", "Program Name": '"Shelter, ""North"""', "Program Start Date": "03/05/2024",
                  "Program End Date": "N/A", "Age": "abc", "Dismissal Reason": "NULL"})
    path.write_text(header + "\n" + ",".join(cells[h] for h in EXPORT_HEADERS) + "\n")
    row = read_enrollments(spark, str(path), fmt="csv").first()
    assert row["client_id"] == 7 and row["program_name"] == 'Shelter, "North"'
    assert str(row["start_date"]) == "2024-03-05" and row["end_date"] is None
    assert row["age"] is None and row["dismissal_reason"] is None


def test_roster_csv_headers(spark, tmp_path):
    path = tmp_path / "roster.csv"
    path.write_text('"Case Number","CH/Not CH","Assessed"\n5,CH,2024-01-01\n6,"CH ",2024-01-02\n')
    rows = [tuple(r) for r in read_chronic_roster(spark, str(path), fmt="csv").collect()]
    assert rows == [(5, "CH"), (6, "CH ")]
    assert set(ROSTER_HEADERS.values()) == {"client_id", "chronic_code"}


def _export(spark, drop=()):
    return spark.read.parquet(data_dir("sf0.001") + "/enrollments.parquet").drop(*drop)


def _with_lookups(spark, folder):
    for name in ("programs", "exit_reasons", "chronic_roster"):
        spark.read.parquet(data_dir("sf0.001") + f"/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_file_without_an_identifier_column_fails(spark, scratch, fmt):
    _with_lookups(spark, scratch)
    writer = _export(spark, ["gender"]).write.option("header", True).option("escape", '"')
    writer.format(fmt).save(f"{scratch}/enrollments.{fmt}")
    for job in (jobs.drop_identifiers, jobs.pool_monthly_snapshot):
        with pytest.raises(ValueError, match="gender"):
            job(spark, scratch)


def test_csv_export_gives_the_same_report(spark, scratch):
    _with_lookups(spark, scratch)
    _export(spark).write.option("header", True).option("escape", '"').csv(f"{scratch}/enrollments.csv")
    assert (jobs.pool_monthly_report(spark, scratch).collect()
            == jobs.pool_monthly_report(spark, data_dir("sf0.001")).collect())


def test_streams_read_an_export_of_many_files(spark, scratch):
    _with_lookups(spark, scratch)
    _export(spark).repartition(5).write.parquet(f"{scratch}/enrollments.parquet")
    assert jobs.streaming_enrollment_ingest(spark, scratch).count() == _export(spark).count()


def test_clock_time_is_kept_in_any_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        read = jobs.read_enrollments(spark, data_dir("sf0.001")).selectExpr("cast(max(updated_at) as string) t").first().t
        held = _export(spark).selectExpr("cast(max(updated_at) as string) t").first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert read == held


def _export_files(spark, path, *parts):
    """One CSV folder of several files; each part names the columns of its file, in order."""
    raw = _export(spark)
    headers = {v: k for k, v in EXPORT_HEADERS.items()}
    for i, columns in enumerate(parts):
        (raw.where(f"pmod(xxhash64(client_id, updated_at), {len(parts)}) = {i}")
         .select([raw[c].cast("string").alias(headers.get(c, c)) for c in columns]).coalesce(1)
         .write.mode("append").option("header", True).option("escape", '"').option("emptyValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def test_csv_files_with_other_column_orders(spark, scratch):
    columns = _export(spark).columns
    _export_files(spark, scratch + "/export", columns, columns[::-1], columns[5:] + columns[:5])
    found = read_enrollments(spark, scratch + "/export", fmt="csv", multi_line=True)
    held = read_enrollments(spark, data_dir("sf0.001") + "/enrollments.parquet")
    assert_same_rows(rows_of_spark(found.select(held.columns)), rows_of_spark(held))
    snapshot = jobs.snapshot_and_report_from_csv(spark, data_dir("sf0.001"), scratch + "/export", "shelter", 2024, 3,
                                                 scratch + "/out")
    assert_same_rows(rows_of_spark(snapshot), rows_of_spark(jobs.shelter_monthly_snapshot(spark, data_dir("sf0.001"))))


@pytest.mark.parametrize("lacking", [0, 1])
def test_one_csv_file_without_an_identifier_fails(spark, scratch, lacking):
    columns = _export(spark).columns
    parts = [columns, columns]
    parts[lacking] = [c for c in columns if c != "name"]
    _export_files(spark, scratch + "/export", *parts)
    with pytest.raises(ValueError, match="name"):
        jobs.snapshot_and_report_from_csv(spark, data_dir("sf0.001"), scratch + "/export", "pool", 2024, 3,
                                          scratch + "/out")
    assert not os.path.exists(scratch + "/out")
