"""Text files with good and bad lines, loaded by position."""

import os

from cumulus.sources import loaders
from cumulus.sources.raw import read_pagecount_files


def _file(scratch, *lines):
    path = os.path.join(scratch, "input.txt")
    with open(path, "wb") as handle:
        handle.write("".join(f"{line}\n" for line in lines).encode())
    return path, os.path.join(scratch, "table")


def test_songs(spark, scratch):
    """Made-up lines; the bad ones stay as they are."""
    good = ['T1, "A" \\x ,S1,,A1,,Name,1.5,1E-4,.5,2001', "T2,,,,,,,,,,", "T3,\rt\t,S,R,A,M,N ,-0.0,NaN,Infinity,+0", "T3,\rt\t,S,R,A,M,N ,-0.0,NaN,Infinity,+0"]
    bad = [
        "", ",no id,S,R,A,M,N,1,1,1,2001", "T4,a,comma,S,R,A,M,N,1,1,1,2001", "T5,t,S,R,A,M,N,1,1,1", "T6,t,S,R,A,M,N,1,1,1,2001\r", "T7,t,S,R,A,M,N,1.5f,1,1,1",
        "T8,t,S,R,A,M,N,1,1,1,2147483648", "T9,t,S,R,A,M,N,1,1,1,1.0", "Ta,t,S,R,A,M,N, 1,1,1,1", "Tb,t,S,R,A,M,N,x,1,1,1", "T7,t,S,R,A,M,N,1.5f,1,1,1",
    ]
    path, out = _file(scratch, *good[:2], *bad, *good[2:])
    rows = loaders.load_songs(spark, path, out).collect()
    assert sorted((r.track_id, r.title, r.release, r.artist_name, r.duration, r.artist_familiarity, r.year) for r in rows)[:2] == [
        ("T1", ' "A" \\x ', None, "Name", 1.5, 1e-4, 2001), ("T2", None, None, None, None, None, None)
    ]
    assert [r.title for r in rows if r.track_id == "T3"] == ["\rt\t"] * 2 and [r.year for r in rows if r.track_id == "T3"] == [0, 0]
    assert sorted(r.line for r in loaders.quarantined(spark, out).collect()) == sorted(bad)


def test_sales_and_links(spark, scratch):
    path, out = _file(scratch, "T1,2024-11-02,5", "T1,2024-11-02,", "T1,2024-02-30,5", "T1,2024-11-2,5", ",2024-11-02,5", "T1,,5", "T1,2024-11-02,99999999999999999999")
    found = [(r.track_id, str(r.sale_date), r.sales_count) for r in loaders.load_sales(spark, path, out).collect()]
    assert sorted(found, key=str) == [("T1", "2024-11-02", 5), ("T1", "2024-11-02", None)]
    assert loaders.quarantined(spark, out).count() == 5
    path, out = _file(scratch, "1,2", "-1,2", "1,", "1,2,3", "a,b")
    assert sorted(map(tuple, loaders.load_links(spark, path, out).collect())) == [(-1, 2), (1, 2)]


def test_articles(spark, scratch):
    path, out = _file(scratch, "1\tCloud\tnow\t<p>a\\nb</p> ", "2\t\t\t", "x\tt\tr\tb", "3\ttab\tin\ttitle\tb", "4\tshort\tb", "9223372036854775808\tt\tr\tb")
    assert sorted(map(tuple, loaders.load_articles(spark, path, out).collect())) == [(1, "Cloud", "<p>a\\nb</p> "), (2, "", "")]
    assert loaders.quarantined(spark, out).count() == 4


def test_empty_file(spark, scratch):
    path, out = _file(scratch)
    assert loaders.load_songs(spark, path, out).count() == 0 == loaders.quarantined(spark, out).count()


def test_hourly_files_named_by_file_or_folder(spark, scratch):
    names = ["pagecounts-20241102-130000", "pagecounts-20241102-140000", "log_file=pagecounts-20241103-000000/part-0"]
    for i, name in enumerate(names):
        path = os.path.join(scratch, "logs", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as handle:
            handle.write(f"en Apple {i} 100\n\n")
    rows = read_pagecount_files(spark, [os.path.join(scratch, "logs", n) for n in names])
    assert sorted({r.log_file for r in rows.collect()}) == ["pagecounts-20241102-130000", "pagecounts-20241102-140000", "pagecounts-20241103-000000"]
    assert rows.count() == 6
