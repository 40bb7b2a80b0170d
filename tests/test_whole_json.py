"""JSON fields count only if the whole text is one value of the declared kind."""

import pytest

from sluice.functions.orders import parsed_props, whole_json


@pytest.mark.parametrize("text, value", [
    ('[{"a":1}]', [(1,)]), (' [ ] ', []), ('[{"a":1}],"w":1', None), ('[{"a":1}],[]', None), ('[{"a":1}]]', None), ('[{"a":1}] x', None),
    ('[{"a":1}', None), ("", None), (None, None), ('{"a":1}', None), ('[{"a":1}]}', None),
])
def test_lines_are_one_array(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(whole_json(df.t, "array<struct<a:int>>")).first()[0] == value


@pytest.mark.parametrize("text, promo", [('{"promo":"a","more":[1]}', "a"), ('{"promo":"a"},"w":1', None), ('{"promo":"a"}}', None), ('{"promo":"a"', None)])
def test_props_are_one_object(spark, text, promo):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parsed_props(df.t).promo).first()[0] == promo
