import gzip

from fleetcells.sources import text
from tests.support.compare import assert_same_rows
from tests.support.frames import DAY, NEXT_DAY, write_text


def collect_in_line_order(lines_df):
    rows = sorted(lines_df.collect())
    assert len({row.line_id for row in rows}) == len(rows)
    return [tuple(row[1:]) for row in rows]


def test_raw_lines_include_source_folder_and_file(spark, tmp_path):
    files = {
        "gps_history_1/a b+%.csv": ["1", ""],
        "gps_history_2/gw/b.csv": ["2"],
        "loose.csv": ["3"],
    }
    lines_df = text.read_raw_folders(spark, write_text(tmp_path / "raw data", files))
    assert collect_in_line_order(lines_df) == [
        ("gps_history_1", "a b+%.csv", "1"),
        ("gps_history_1", "a b+%.csv", ""),
        ("gps_history_2", "gw/b.csv", "2"),
        (None, "loose.csv", "3"),
    ]


def test_read_day_files_reads_single_file_or_folder_in_natural_order(spark, tmp_path):
    root = write_text(
        tmp_path,
        {DAY: ["a"], f"{NEXT_DAY}/part-10": ["d"], f"{NEXT_DAY}/part-9": ["b\r", "c"]},
    )
    (tmp_path / NEXT_DAY / "part-11.gz").write_bytes(gzip.compress(b"e"))
    (tmp_path / NEXT_DAY / "_SUCCESS").write_text("not a day file")
    actual = [
        (day, line)
        for day, _, line in collect_in_line_order(text.read_day_files(spark, root))
    ]
    assert actual == [(DAY, "a"), *((NEXT_DAY, line) for line in "bcde")]


def test_line_ids_preserve_file_order_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        name: [str(n) if n % 7 else "" for n in range(size)]
        for name, size in (("a", 3000), ("b", 5), ("c", 900))
    }
    lines_df = text.read_directory_file(spark, write_text(tmp_path, files))
    assert collect_in_line_order(lines_df) == [
        (name, line) for name, lines in files.items() for line in lines
    ]


def test_read_directory_file_accepts_single_file_path(spark, tmp_path):
    write_text(tmp_path, {"terminals.csv": ["1,1路,3201"], "other.csv": ["x"]})
    lines_df = text.read_directory_file(spark, str(tmp_path / "terminals.csv"))
    assert_same_rows(lines_df.drop("line_id"), [("terminals.csv", "1,1路,3201")])


def test_day_filter_prunes_files_of_excluded_days(spark, tmp_path):
    root = write_text(
        tmp_path, {f"gps_history_{day}/gw.csv": [day] for day in ("1", "[1]", "3")}
    )
    # Deliberately corrupt gzip file: any job that opens it fails.
    (tmp_path / "gps_history_3" / "broken.gz").write_bytes(b"not gzip")
    cases = [
        (text.DayFilter(without=["3"]), ["1", "[1]"]),
        (text.DayFilter(["[1]"]), ["[1]"]),
        (text.DayFilter([]), []),
    ]
    for day_filter, expected in cases:
        assert (
            sorted(
                row.line_text
                for row in text.read_raw_folders(spark, root, day_filter).collect()
            )
            == expected
        )
