"""HTML table extraction on pages built in the test (all content made up)."""

from __future__ import annotations

import pandas as pd

from seiscat import jobs
from seiscat.operators.cleaning import clean_bulletin
from seiscat.sources.html_tables import (
    all_table_rows,
    event_table_by_content,
    event_rows,
    extract_tables,
    extraction_summary,
    page_extract_rejects,
    parse_event_table,
    select_html_table,
)
from seiscat.sources.http import decode_page
from seiscat.sources.tables import read_table

HEAD = (
    '<html><body><table class="MsoNormalTable"><tr><td>banner<br></td></tr></table>'
    '<table class="other"><tr><td>not counted</td></tr></table>'
    '<table class="MsoNormalTable"><tr><td>legend</td></tr></table>'
)
TITLE = '<tr><td colspan="6">title</td></tr><tr><th>Time</th><th>Lat</th><th>Lon</th><th>Depth</th><th>Mag</th><th>Location</th></tr>'


def page(rows: str, extra_head: str = "") -> str:
    return HEAD + extra_head + '<TABLE class="wide MsoNormalTable">' + TITLE + rows + "</table></body></html>"


ROW = (
    '<tr><td><a href="#"><span>05 Mar 2024 - 01:07 PM</span></a></td><td>&nbsp;14.25 </td>'
    "<td>121.50</td><td>&lt;001</td><td>2.5</td><td>006<br>\n\t  km N 6&deg; E of Town &amp; Co (Alpha)</td></tr>"
)


def pages_df(spark, htmls):
    return spark.createDataFrame([(i, h) for i, h in enumerate(htmls)], "fetch_id long, html string")


def test_parser_picks_third_matching_table_and_decodes_entities():
    found, rows = parse_event_table(page(ROW))
    assert found and len(rows) == 3
    assert rows[2][1] == " 14.25 "
    assert rows[2][3] == "<001"
    assert rows[2][5] == "006\n\t  km N 6° E of Town & Co (Alpha)"
    assert rows[1] == []  # header cells are <th>, not cells


def test_nested_matching_table_counts():
    nested = '<html><body><table class="MsoNormalTable"><tr><td><table class="MsoNormalTable"><tr><td>x</td></tr></table></td></tr></table>'
    html = nested + '<table class="MsoNormalTable"><tr><td>legend</td></tr></table></body></html>'
    found, rows = parse_event_table(html)
    assert found and rows == [["legend"]]


def test_rows_rejects_and_projection(spark):
    short = "<tr><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td></tr>"
    seven = ROW.replace("</tr>", "<td>extra</td></tr>")
    htmls = [page(ROW + short + seven), HEAD + "</body></html>", page("")]
    pages = pages_df(spark, htmls)
    ex = extract_tables(pages)
    status = {r["fetch_id"]: (r["found"], r["n_tr"]) for r in select_html_table(ex).collect()}
    assert status == {0: (True, 5), 1: (False, None), 2: (True, 2)}
    rows = event_rows(pages).orderBy("row_seq").collect()
    assert [r["row_seq"] for r in rows] == [2, 4]
    assert rows[0]["latitude"] == "14.25" and rows[0]["relative_location"].startswith("006\n")
    assert rows[1]["relative_location"].endswith("(Alpha)")
    rejects = sorted((r["fetch_id"], r["reason"], r["row_seq"], r["n_cells"]) for r in page_extract_rejects(ex).collect())
    assert rejects == [(0, "short_row", 3, 5), (1, "no_table", None, None)]
    summary = {r["fetch_id"]: tuple(r)[1:] for r in extraction_summary(ex).collect()}
    assert summary == {0: (True, 5, 2, 1), 1: (False, None, 0, 0), 2: (True, 2, 0, 0)}


def test_round_trip_render_then_extract(spark):
    fields = ["05 March 2024 - 01:07 PM", "4.35", "116.65", "006", "2.5", "006\n  km N 6° E of Town (P & Q)"]
    cells = "".join(f"<td>{f.replace('&', '&amp;').replace('<', '&lt;')}</td>" for f in fields)
    out = event_rows(pages_df(spark, [page(f"<tr>{cells}</tr>")])).first()
    assert [out[c] for c in ("datetime", "latitude", "longitude", "depth_km", "magnitude", "relative_location")] == fields


def test_windows_1252_page_decodes():
    body = "<html><body>6° E</body></html>".encode("cp1252")
    assert "6° E" in decode_page(body, "text/html")


# -- tables found by what they hold ---------------------------------------------
EVENT_ROW = "<tr><td> 05 Mar 2024 - 01:07 PM </td><td>14.25</td><td>121.50</td><td>010</td><td>2.5</td><td>Town (Alpha)</td></tr>"


def found_by_content(spark, *pages):
    df = spark.createDataFrame(list(enumerate(pages)), "fetch_id long, html string")
    return sorted(tuple(r) for r in event_table_by_content(all_table_rows(df)).collect())


def test_the_event_table_is_found_wherever_it_stands(spark):
    """Made-up layouts: another class, a table before, tables inside, no table, broken markup."""
    heading = "<tr><td>Time</td><td>Lat</td><td>Lon</td><td>Depth</td><td>Mag</td><td>Place</td></tr>"
    no_time = "<tr><td>unknown</td><td>-</td><td>-</td><td>-</td><td>3.0</td><td></td></tr>"
    events = f"<table class=new>{heading}{EVENT_ROW}{no_time}{EVENT_ROW}</table>"
    news = f"<table>{EVENT_ROW}</table>"
    want = ["05 Mar 2024 - 01:07 PM", "14.25", "121.50", "010", "2.5", "Town (Alpha)"]
    rows = lambda page: [(page, 1, *want), (page, 2, "unknown", "-", "-", "-", "3.0", ""), (page, 3, *want)]
    pages = [news + events, f"<table><tr><td>{events}</td></tr></table>", "<p>no table</p>", None, f"{news}{news.replace('14.25', '1.00')}", "<![x<table>" + EVENT_ROW]
    got = found_by_content(spark, *pages)
    assert [r for r in got if r[0] < 4] == rows(0) + rows(1)
    assert [r for r in got if r[0] == 4] == [(4, 0, *want)]


def test_usual_pages_give_the_same_rows_by_content(spark, mid_dir):
    pages = read_table(spark, mid_dir, "bulletin_pages")
    by_place = event_rows(pages)
    usable = clean_bulletin(by_place.withColumnRenamed("fetch_id", "path").withColumnRenamed("row_seq", "line_no"))
    usable = usable.filter("coalesce(cast(datetime as string), cast(latitude as string), cast(longitude as string), cast(depth_km as string), cast(magnitude as string)) is not null")
    want = by_place.join(usable.selectExpr("path as fetch_id", "line_no as row_seq"), ["fetch_id", "row_seq"], "left_semi")
    found = event_table_by_content(all_table_rows(pages))
    placed = want.select("fetch_id").distinct()
    assert sorted(map(tuple, found.join(placed, "fetch_id", "left_semi").collect())) == sorted(map(tuple, want.collect()))


def test_workers_get_pages_a_few_megabytes_at_a_time(spark, small_dir):
    jobs.extraction_summary_per_fetch(spark, small_dir)
    pages = spark.range(0, 100, numPartitions=1).selectExpr("repeat('x', 1000000) html")
    sizes = pages.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long")
    assert max(r.n for r in sizes.collect()) <= 10
