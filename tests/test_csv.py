"""CSV cells with line breaks, quotes and times in a given format."""

from __future__ import annotations

import datetime as dt

from prepframe.plans import comments

CELLS = ["two\nlines", " spaces ", 'say "hi", all', "a\\", '\\"', "mixed\r\nends\rhere\n", "NA", "", "\n", '"', "é,;\t"]


def test_comments_keep_every_character(spark, tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    records = [f'{i},{i + 1:02d}/03/2024 09:0{i % 10},"' + c.replace('"', '""') + '"\n' for i, c in enumerate(CELLS)]
    for part, some in enumerate((records[:6], [*records[6:], "90,31/02/2024 10:00,\n"])):
        (folder / f"part-{part}.csv").write_bytes(("comment_id,written,comment\n" + "".join(some)).encode())
    got = {r["comment_id"]: (r["written"], r["comment"]) for r in comments.load(spark, str(folder)).collect()}
    want = {i: (dt.datetime(2024, 3, i + 1, 9, i % 10), None if c in ("NA", "") else c) for i, c in enumerate(CELLS)}
    assert got == want | {90: (None, None)}
