"""Approximate distinct pages stay within 5% of the exact count."""

from pagepulse.plans import runs


def test_estimates_within_bound(spark, sf001, odd):
    for tables_dir in (sf001, odd):
        exact = {r.domain: r.article_count for r in runs.run_article_counts(spark, tables_dir).collect()}
        approx = {r.domain: r.article_count_estimate for r in runs.run_approx_article_counts(spark, tables_dir).collect()}
        assert set(exact) == set(approx)
        for domain, n in exact.items():
            assert abs(approx[domain] - n) <= 0.05 * n, domain
