"""Results extracted from rendered pages equal the rows they were rendered from."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from pitwall.functions.html_tables import parse_page
from pitwall.operators import html
from pitwall.plans.pages import extract_results, extraction_report_of

HOST = "https://wiki.example.org"
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up pages for the test: a season calendar and race pages with the usual noise.
SEASON = f"""<html><head><script>if (a < b) {{ document.write("<table class='wikitable'><tr><th>Laps</th><th>Points</th></tr></table>"); }}</script></head>
<body><table class="wikitable sortable"><tr><th>Round</th><th>Grand Prix</th><th>Report</th></tr>
<tr><td>1</td><td>A</td><td><a href="/wiki/2020_A_Grand_Prix_(X)">Report</a></td></tr>
<tr><td>2</td><td>B</td><td><a href="//wiki.example.org/wiki/2020_B_Grand_Prix_(X)">Report</a></td></tr>
<tr><td>3</td><td>C</td><td>Report</td></tr>
<tr><td>4</td><td>D</td><td><a href="{HOST}/wiki/2020_D_Grand_Prix_(X)">Report</a></td></tr>
<tr><td>5</td><td>E</td><td><a href="/wiki/2020_E_Grand_Prix_(X)">Report</a></td></tr>
<tr class="sortbottom"><td colspan="3">Source:<sup>[1]</sup></td></tr></table></body></html>"""

RACE_A = """<html><body>
<table class="infobox"><tr><th>Laps</th><td>50</td></tr></table>
<table class="wikitable"><tr><th>Pos.</th><th>No.</th><th>Laps</th><th>Points</th></tr>
<tr><td>1</td><td>99</td><td>3</td><td>8</td></tr><tr><td>x</td></tr></table>
<table class="wikitable sortable"><tr><th>Pos.</th><th>No.</th><th>Driver</th><th>Laps<sup>1</sup></th><th>Time/Retired</th><th>Start</th><th>Pts.</th><th>Driver</th></tr>
<tr><th scope="row">1</th><td>44</td><td><table class="flagbox"><tr><td><a href="/wiki/Ada">Ada &amp; Co</a></td></tr></table></td><td>50</td><td>1:30:00.000</td><td>3</td><td>26<sup>1</sup></td><td>dup</td></tr>
<tr><th>2</th><td>7</td><td>Bo</td><td>50</td><td>+5.123</td><td>1</td><td>18</td><td>dup</td></tr>
<tr><th>Ret</th><td>20</td><td>Ed</td><td>10</td><td>Engine, fire</td><td>2</td><td></td><td>dup</td></tr>
<tr><td colspan="8">Fastest lap: Bo</td></tr>
<tr><td colspan="8">Source</td></tr></table>
<table class="wikitable"><tr><th>Pos.</th><th>Driver</th><th>Points</th></tr><tr><td>1</td><td>Ada</td><td>26</td></tr></table>
</body></html>"""

RACE_B_EMPTY = """<html><body><table class="wikitable"><tr><th>Pos.</th><th>Laps</th><th>Points</th></tr>
<tr><td colspan="3">Cancelled</td></tr></table></body></html>"""

RACE_D_NO_TABLE = "<html><body><p>Stub</p></body></html>"


def pages_df(spark):
    rows = [
        (1, f"{HOST}/wiki/2020_Test_Series", T0, 200, SEASON),
        (2, f"{HOST}/wiki/2020_A_Grand_Prix_(X)", T0, 200, RACE_A.replace("1:30:00.000", "9:99:99.999")),
        (3, f"{HOST}/wiki/2020_A_Grand_Prix_(X)", T0 + dt.timedelta(days=3), 200, RACE_A),
        (4, f"{HOST}/wiki/2020_B_Grand_Prix_(X)", T0, 200, RACE_B_EMPTY),
        (5, f"{HOST}/wiki/2020_D_Grand_Prix_(X)", T0, 200, RACE_D_NO_TABLE),
        (6, f"{HOST}/wiki/2020_A_Grand_Prix_(X)", T0 + dt.timedelta(days=9), 404, None),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")


def test_parser_cells_and_nesting():
    tables, links = parse_page(RACE_A, f"{HOST}/wiki/2020_A_Grand_Prix_(X)")
    assert [t["table_idx"] for t in tables] == [0, 1, 2, 3, 4]
    main = tables[2]
    assert main["rows"][1][2]["text"] == "Ada & Co"
    assert main["rows"][1][6]["text"] == "26 1"
    assert "Laps" in main["th_texts"] and "Pts." in main["th_texts"]
    assert tables[3]["classes"] == ["flagbox"] and len(tables[3]["rows"]) == 1
    assert f"{HOST}/wiki/Ada" in links


def test_script_text_is_not_markup():
    tables, _ = parse_page(SEASON, f"{HOST}/wiki/2020_Test_Series")
    assert len(tables) == 1


def test_results_from_rendered_pages(spark):
    ex = extract_results(spark, pages_df(spark))
    rows = sorted(tuple(r) for r in ex.results.select(
        "series", "season", "round", "row_idx", "pos_raw", "no_raw", "laps_raw", "time_raw", "points_raw").collect())
    assert rows == [
        ("test_series", 2020, 1, 1, "1", "44", "50", "1:30:00.000", "26 1"),
        ("test_series", 2020, 1, 2, "2", "7", "50", "+5.123", "18"),
        ("test_series", 2020, 1, 3, "Ret", "20", "10", "Engine, fire", ""),
    ]
    extra = ex.results.filter("row_idx = 1").first()["extra"]
    assert extra == {"Driver": "Ada & Co"}
    cal = sorted((r["round"], r["report_url"]) for r in ex.calendar.collect())
    assert cal == [
        (1, f"{HOST}/wiki/2020_A_Grand_Prix_(X)"),
        (2, f"{HOST}/wiki/2020_B_Grand_Prix_(X)"),
        (3, None),
        (4, f"{HOST}/wiki/2020_D_Grand_Prix_(X)"),
        (5, f"{HOST}/wiki/2020_E_Grand_Prix_(X)"),
    ]
    report = sorted((r["round"], r["reason"]) for r in extraction_report_of(ex).collect())
    assert report == [(2, "empty_table"), (3, "no_link"), (4, "no_table"), (5, "missing_page")]


def test_header_of_chosen_table(spark):
    parsed = html.narrow_to_jobs(html.parsed_latest_pages(pages_df(spark)))
    chosen = html.race_classification_tables(parsed).collect()
    assert len(chosen) == 1
    assert chosen[0]["table_idx"] == 2 and chosen[0]["n_rows"] == 3
    assert chosen[0]["header"][3] == "Laps 1"


def test_pages_of_one_batch_are_parsed_in_portions():
    docs = [RACE_A, None, SEASON, RACE_A, RACE_D_NO_TABLE]
    urls = [f"{HOST}/wiki/{i}" for i in range(len(docs))]
    batch = pa.RecordBatch.from_pydict({"url": urls, "html": pa.array(docs, pa.string())})
    parts = list(html.page_parser(["url"], True, portion=len(RACE_A) + 1)(iter([batch])))
    assert [part.column("url").to_pylist() for part in parts] == [urls[:3], urls[3:]]
    found = [(row["tables"], row["links"]) for part in parts for row in part.to_pylist()]
    assert found == [parse_page(doc, url) for doc, url in zip(docs, urls)]
