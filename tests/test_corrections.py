"""Hand-written expected results at the edges of the comparison rules."""
from parity.operators.checks import Check, side_values
from parity.sources.files import landed_file_shapes


def test_codes_stay_text_and_blank_lines_are_no_rows(spark):
    bodies = ["code,n\n12D,1\n7F,2\n\t\n \t \n", "\t\n  \n"]
    files = spark.createDataFrame([(i, f"f{i}", "d", b) for i, b in enumerate(bodies)], "file_id long, file_name string, folder string, body string")
    got = {r.file_id: r for r in landed_file_shapes(files).collect()}
    assert (got[0].n_rows, got[0].numeric_columns) == (2, ["n"])
    assert (got[1].n_rows, got[1].n_columns, got[1].delimiter) == (0, 0, None)


def test_one_invalid_pattern_leaves_other_checks_alone(spark):
    df = spark.createDataFrame([("abc",), ("abc\u0085",)], "name string")
    checks = [Check("a", "name", "pattern_match", "(["), Check("b", "name", "count"), Check("c", "name", "regex_check")]
    got = {r.check_key: r for r in side_values(df, checks).collect()}
    assert got["a"].value == "ERROR" and "invalid pattern" in got["a"].error
    assert (got["b"].value, got["c"].value) == ("2", "1")


def test_equal_means_match_whatever_the_column_types(spark):
    from parity.plans.engine import PairCheck, compare_sides
    ints = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    got = [compare_sides(ints, ints.selectExpr(f"cast(v as {kind}) as v"), [PairCheck("v", "v", "avg")]).first() for kind in ("decimal(12,2)", "bigint")]
    assert [(r["is_match"], r["source_value"], r["target_value"]) for r in got] == [(True, "1.3333333333333333", "1.3333333333333333")] * 2
    other = spark.createDataFrame([(1,), (2,), (2,)], "v int").selectExpr("cast(v as decimal(12,2)) as v")
    assert not compare_sides(ints, other, [PairCheck("v", "v", "avg")]).first()["is_match"]
