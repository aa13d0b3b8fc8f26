"""Values at the edge of what counts as a number, a time, an event or a list."""

from marquee.functions import decode_event, epoch_seconds_ts, finite_number, is_json_object, plain_int
from marquee.operators.rollup import estimate, id_sketch


def column(spark, values, of):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").coalesce(1).select(of("v")).collect()]


def test_a_line_break_is_no_part_of_a_number(spark):
    assert column(spark, ["7", "7\n", "007"], plain_int) == [7, None, 7]
    assert [v is None for v in column(spark, ["1731925710", "1731925710\n"], epoch_seconds_ts)] == [False, True]


def test_long_numbers_count_while_they_are_finite(spark):
    assert column(spark, ["0" * 400 + "4.5", "1" + "0" * 301, "1" + "0" * 400], finite_number) == [4.5, 1e301, None]


def test_events_are_strict_json(spark):
    values = ['{"idMovie":"1","valoration":"NaN"}', '{"idMovie":"1","valoration":4}', "{'idMovie':'1'}", '{"valoration":NaN}']
    assert [e and e["valoration"] for e in column(spark, values, decode_event)][:2] == [None, 4.0]
    assert column(spark, values, is_json_object) == [True, True, False, False]


def test_an_empty_id_is_counted(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "v string")
    assert df.agg(estimate(id_sketch("v"))).first()[0] == 2
