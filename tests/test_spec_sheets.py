"""Spec sheets against a plain Python reading of the same items."""

import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from reelmart.plans import spec_sheets
from tests.conftest import as_multiset

NUMBER = re.compile(r"-?0*([0-9]*?)(\.[0-9]+)?")


def good(value):
    if not isinstance(value, dict) or len(value) != 1:
        return False
    (tag, inner), = value.items()
    if tag == "M":
        return isinstance(inner, dict) and all(map(good, inner.values()))
    if not isinstance(inner, str) or tag not in ("S", "N"):
        return False
    return tag == "S" or bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", inner)) and len(NUMBER.fullmatch(inner)[1]) <= 28


def leaves(members, path=""):
    for name, value in members.items():
        here = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
        (tag, inner), = value.items()
        if tag == "M":
            yield from leaves(inner, here)
        else:
            yield here, inner, Decimal(inner).quantize(Decimal("1e-10"), ROUND_HALF_UP) if tag == "N" else None


def imported(puts):
    latest, invalid = {}, set()
    for request_id, text in puts:
        try:
            item = json.loads(text)
        except ValueError:
            item = None
        if isinstance(item, dict) and all(map(good, item.values())) and item.get("id", {}).get("S"):
            latest[item["id"]["S"]] = max(latest.get(item["id"]["S"], (-1,)), (request_id, item), key=lambda x: x[0])
        else:
            invalid.add(request_id)
    return [(key, *leaf) for key, (_, item) in latest.items() for leaf in leaves(item)], invalid


# Made-up sheets at the edges of the format.
MADE_UP = [
    '{"id":{"S":"a"},"s":{"M":{"~x/":{"M":{"":{"S":"a\\u2028{\\"M\\":{}}"}}},"e":{"M":{}}}}}',
    '{"id":{"S":"b"},"n":{"N":"0.00000000005"},"n2":{"M":{"deep":{"N":"-1.00000000005"}}}}',
    '{"id":{"S":"c"},"s":{"M":{"k":{"N":"1"},"k":{"S":"last"}}}}',
    '{"id":{"S":""}}', '{"id":{"N":"5"}}', '{"id":{"S":"d"},"x":{"M":{"y":{"N":"abc"}}}}', '{"id":{"S":"d"},"x":{"M":{"y":"bare"}}}',
    '{"id":{"S":"d"}} more', '{"id":{"S":"d"}', '[]', '{}',
    '{"id":{"S":"z"},"m":%s{"S":"deep"}%s}' % ('{"M":{"m":' * 12, "}}" * 12),
]


@pytest.mark.parametrize("source", ["made up", "sf_dir", "odd_dir"])
def test_specifications(spark, request, tmp_path, source):
    if source == "made up":
        puts = spark.createDataFrame(list(enumerate(MADE_UP)), "request_id long, item string")
    else:
        puts = spark.read.parquet(os.path.join(request.getfixturevalue(source), "spec_puts.parquet"))
    want, invalid = imported([tuple(r) for r in puts.select("request_id", "item").collect()])
    assert as_multiset(spec_sheets.spec_sheet_import(puts).collect()) == as_multiset(want)
    assert {r.request_id for r in spec_sheets.classify_sheets(puts).where("not valid").collect()} == invalid


def test_nested_columns_keep_deep_maps(spark, tmp_path):
    item = '{"id":{"S":"1"},"specs":{"M":{"display":{"M":{"size":{"N":"6.1"},"resolution":{"M":{"width":{"N":"1170"}}}}}}}}'
    spark.createDataFrame([(1, item), (2, "{")], "request_id long, item string").write.parquet(str(tmp_path / "puts"))
    declared = {"id": "S", "specs": {"display": {"size": "N", "resolution": {"width": "N"}, "colours": "M"}}}
    spec_sheets.run_spec_sheet_import(spark, str(tmp_path / "puts"), str(tmp_path / "sheets"), str(tmp_path / "bad"), declared)
    row = spark.read.parquet(str(tmp_path / "sheets")).first()
    assert row.id == "1" and row.specs.display.resolution.width == 1170 and row.specs.display.colours is None
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [(2, "{")]
