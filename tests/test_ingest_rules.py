import json

import pytest
from hitlake.operators import ingest


def _properties(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    valid, text = ingest.properties_fields()
    return [tuple(r) for r in df.select(valid, text).collect()]


def test_property_rendering(spark):
    # made-up request bodies for the test
    got = _properties(spark, ['{"properties": {"Plan": "a", "plan": "b", "flag": true, "n": 12, "z": null}}',
                              '{"properties": {"bad key": "x"}}'])
    assert got[0] == (True, '{"flag":"True","n":"12","plan":"b","z":""}')
    assert got[1] == (False, None)


def test_property_numbers(spark):
    # made-up request body for the test
    body = '{"properties": {"a": 12.50, "b": 1e3, "c": 12345678901234567890, "d": 0.00001, "e": 1e16, "f": 7}}'
    assert _properties(spark, [body])[0] == (True, '{"a":"12.5","b":"1000.0","c":"12345678901234567890","d":"1e-05","e":"1e+16","f":"7"}')


def test_numbers_are_written_as_short_as_possible(spark):
    # made-up request body for the test
    numbers = {"a": "5.6843418860808015e-14", "b": "0.30000000000000004", "c": "2e23", "d": "-1.0e-5", "e": "9007199254740993.0", "f": "0.1"}
    body = '{"properties": {' + ", ".join(f'"{k}": {v}' for k, v in numbers.items()) + "}}"
    assert json.loads(_properties(spark, [body])[0][1]) == {k: repr(float(v)) for k, v in numbers.items()}


