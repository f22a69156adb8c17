import pandas as pd

from hitlake.operators import crawlers


def _window_rows(small_dir):
    hits = pd.read_parquet(f"{small_dir}/crawler_events.parquet").drop_duplicates("id")
    sites = pd.read_parquet(f"{small_dir}/tracked_sites.parquet")
    hits = hits[hits.site_id.isin(sites[sites.is_active].site_id)]
    lo, hi = pd.Timestamp("2026-12-02", tz="UTC"), pd.Timestamp("2027-01-01", tz="UTC")
    return hits[(hits.occurred_at >= lo) & (hits.occurred_at < hi)]


def test_bot_categories_match_brute_force(spark, small_dir):
    hits = _window_rows(small_dir)
    got = {r.category: (r["count"], r.total) for r in crawlers.bot_categories(spark, small_dir).collect()}
    assert got == {c: (int((hits.category == c).sum()), len(hits)) for c in ("answer", "indexing", "training", "other")}


def test_bot_pages_order_nulls_last(spark, small_dir):
    hits = _window_rows(small_dir)
    counts = hits.groupby(["path", "status_code"], dropna=False).size().reset_index(name="n")
    rows = sorted(counts.itertuples(index=False),
                  key=lambda r: (-r.n, r.path.encode(), pd.isna(r.status_code), 0 if pd.isna(r.status_code)
                                 else r.status_code))[:8]
    want = [(r.path, None if pd.isna(r.status_code) else int(r.status_code), int(r.n)) for r in rows]
    got = [(r.path, r.status_code, r["count"]) for r in crawlers.bot_pages(spark, small_dir).orderBy("rank").collect()]
    assert got == want
