"""Archive files are paired by path, whatever they hold."""

from __future__ import annotations

from pitwall.plans.racing import archive_merge

API = "DriverId,NPitstops,MedianPitStopDuration,DriverNumber\n"
WIKI = "Pos.,No.,Driver,Constructor,Laps,Time/Retired,Grid,Points\n"
# A made-up archive: a header-only partner, two result files in one round, and files without partner.
FILES = {
    "data/x/2020/API_1_2020.csv": API + "ann,2,22.5,4\n",
    "data/x/2020/WIKI_1_A.csv": WIKI,
    "data/x/2020/API_2_2020.csv": API + "ann,1,21.5,4\n",
    "data/x/2020/WIKI_2_A.csv": WIKI + "1,4,Ann,Team,50,1:30:00.000,1,25\n",
    "data/x/2020/WIKI_2_B.csv": WIKI,
    "data/x/2020/API_3_2020.csv": API + "ann,3,20.5,4\n",
    "data/x/2020/WIKI_3_A.csv": WIKI + "2,4,Ann,Team,50,1:30:00.000,1,18\n",
    "data/x/2020/API_4_2020.csv": API,
    "data/x/2020/WIKI_5_A.csv": WIKI,
    "data/x/2020/.listing": "",
}


def test_pairs_by_path(spark):
    files = spark.createDataFrame([(p, c) for p, c in FILES.items()], "path string, content string")
    rules = spark.createDataFrame([], "driver_id string, from_season int, driver_number int, recorded_at timestamp")
    merged, api_only, wiki_only = archive_merge(files, rules)
    assert [(r["round"], r["driver_id"]) for r in merged.collect()] == [(3, "ann")]
    assert [r["path"] for r in api_only.collect()] == ["data/x/2020/API_4_2020.csv"]
    assert [r["path"] for r in wiki_only.collect()] == ["data/x/2020/WIKI_5_A.csv"]
