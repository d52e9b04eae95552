"""Manifest line parsing: quoting, missing tokens, malformed lines."""

from __future__ import annotations

from prepframe.sources import manifest

# Made-up manifest lines for the test (names and tickets are invented).
LINES = [
    ("f.csv", 2, '1,0,3,"Doe, Mr. John",male,22,1,0,A/5 21171,7.25,,S'),
    ("f.csv", 3, '2,1,1,"Roe, Mrs. Ann ""Annie"" (Ann Lee)",female,38.5,1,0,PC 17599,71.2833,C85,C'),
    ("f.csv", 4, '3,1,3,"Poe, Miss. Eve", FEMALE ,NA,0,0,STON/O2. 3101282,#N/A,n/a,<NA>'),
    ("f.csv", 5, '4,0,3,"Short, Mr. Line",male,35'),
    ("f.csv", 6, '5,0,3,"Bad, Mr. Age",male,about 7,0,0,1234,8.05,,S'),
    ("f.csv", 7, "### export interrupted ###"),
    ("f.csv", 8, '6,0,3,"Extra, Mr. Field",male,30,0,0,1234,8.05,,S,X'),
    ("f.csv", 9, '7,x,3,"Text, Mr. Survived",male,30,0,0,1234,8.05,,S'),
]


def test_parse_manifest_lines(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    parsed = manifest.parse_lines(df)
    good = {r["line_no"]: r for r in manifest.good_rows(parsed).collect()}
    bad = sorted(r["line_no"] for r in manifest.quarantined(parsed).collect())
    assert sorted(good) == [2, 3, 4]
    assert bad == [5, 6, 7, 8, 9]
    assert good[2]["name"] == "Doe, Mr. John" and good[2]["cabin"] is None and good[2]["age"] == 22.0
    assert good[3]["name"] == 'Roe, Mrs. Ann "Annie" (Ann Lee)' and good[3]["fare"] == 71.2833
    assert good[4]["sex"] == " FEMALE " and good[4]["age"] is None and good[4]["fare"] is None
    assert good[4]["cabin"] is None and good[4]["embarked"] is None


def test_each_line_is_split_once(spark, capsys):
    parsed = manifest.parse_lines(spark.createDataFrame(LINES[:1], "file_name string, line_no int, line string"))
    manifest.good_rows(parsed).explain()
    assert capsys.readouterr().out.count("from_csv") == 1


def test_every_missing_token_reads_as_null(spark):
    tokens = [""] + manifest.MISSING_TOKENS
    rows = [("t.csv", i + 2, f"{i},1,2,\"N, Mr. T\",male,{t},0,0,T{i},{t},{t},S") for i, t in enumerate(tokens)]
    parsed = manifest.parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    out = manifest.good_rows(parsed).collect()
    assert len(out) == len(tokens)
    assert all(r["age"] is None and r["fare"] is None and r["cabin"] is None for r in out)


def test_read_csv_files_with_tokens_and_quotes(spark, scratch_dir):
    from prepframe.sources.csv import read_csv
    # made-up passenger file for the test
    text = ("PassengerId,Survived,Name,Age,Fare,Cabin\n"
            '1,0,"Doe, Mr. John",22,7.25,\n'
            '2,1,"Roe, Mrs. Ann ""Annie""",NA,71.2833,C85\n'
            "3,1,\"Poe, Miss. Eve\",#N/A,nan,null\n")
    path = f"{scratch_dir}/people"
    import os
    os.makedirs(path)
    with open(f"{path}/part-1.csv", "w") as fh:
        fh.write(text)
    df = read_csv(spark, path)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types == {"PassengerId": "bigint", "Survived": "bigint", "Name": "string", "Age": "bigint",
                     "Fare": "double", "Cabin": "string"}
    rows = {r["PassengerId"]: r for r in df.collect()}
    assert rows[2]["Name"] == 'Roe, Mrs. Ann "Annie"' and rows[2]["Age"] is None
    assert rows[3]["Fare"] is None and rows[3]["Cabin"] is None and rows[1]["Cabin"] is None
