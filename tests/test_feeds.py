"""Feed parsing on small documents written by the test (made-up rates and locations)."""

import json
import os
import tempfile

from quarry.plans.feeds import parse_rates, top_locations
from quarry.functions.text import normalize_tags


def test_rates_in_legacy_charset(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    doc = (
        '<?xml version="1.0" encoding="windows-1251"?>\n'
        '<ValCurs Date="02.03.2024" name="Foreign Currency Market">'
        '<Valute ID="R01010"><NumCode>036</NumCode><CharCode>AUD</CharCode><Nominal>1</Nominal>'
        "<Name>Австралийский доллар</Name><Value>59,8233</Value></Valute>"
        '<Valute ID="R01020A"><NumCode>944</NumCode><CharCode>AZN</CharCode><Nominal>1</Nominal>'
        "<Name>Азербайджанский манат</Name><Value>53,7034</Value></Valute>"
        "</ValCurs>"
    )
    with open(os.path.join(root, "rates.xml"), "wb") as fh:
        fh.write(doc.encode("windows-1251"))
    rows = sorted(parse_rates(spark, root).collect(), key=lambda r: r.valute_id)
    assert [(str(r.rate_date), r.valute_id, r.num_code, r.char_code, r.nominal, r.name, r.value) for r in rows] == [
        ("2024-03-02", "R01010", 36, "AUD", 1, "Австралийский доллар", 59.8233),
        ("2024-03-02", "R01020A", 944, "AZN", 1, "Азербайджанский манат", 53.7034),
    ]


def test_top_locations_reload_is_stable(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = [
        {"info": {"count": 4, "pages": 2}, "results": [
            {"id": 1, "name": "Alpha", "type": "Planet", "dimension": "C-1", "residents": ["a", "b"]},
            {"id": 2, "name": "Beta", "type": "Moon", "dimension": "C-2", "residents": ["c", "d", "e"]}]},
        {"info": {"count": 4, "pages": 2}, "results": [
            {"id": 3, "name": "Gamma", "type": "Planet", "dimension": "C-1", "residents": []},
            {"id": 4, "name": "Delta", "type": "Station", "dimension": "C-3", "residents": ["f", "g"]}]},
    ]
    os.makedirs(f"{root}/pages")
    for i, page in enumerate(pages):
        with open(f"{root}/pages/page{i}.json", "w") as fh:
            fh.write(json.dumps(page))
    first = sorted(map(tuple, top_locations(spark, f"{root}/pages", "test_top_locations", f"{root}/table").collect()))
    second = sorted(map(tuple, top_locations(spark, f"{root}/pages", "test_top_locations", f"{root}/table").collect()))
    assert first == second == [(1, "Alpha", "Planet", 2), (2, "Beta", "Moon", 3), (4, "Delta", "Station", 2)]


def test_normalize_tags(spark):
    nested = spark.createDataFrame([(1, [["a", None], None, ["b"]]), (2, None)], "id int, t array<array<string>>")
    assert sorted(map(tuple, normalize_tags(nested, "t").collect())) == [(1, ["a", "b"]), (2, [])]
    scalar = spark.createDataFrame([(1, "x"), (2, None)], "id int, t string")
    assert sorted(map(tuple, normalize_tags(scalar, "t").collect())) == [(1, ["x"]), (2, [])]
