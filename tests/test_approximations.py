"""Approximate aggregates against exact brute-force versions, within their stated error."""


from fleamart.plans import analytics, enrichment, registry
from fleamart.sources.tables import read_table


def test_price_quantiles_within_one_percent_of_rank(spark, sf001):
    prices = {}
    for r in enrichment.clean_and_enrich_listings(spark, sf001).select("model", "price").collect():
        prices.setdefault(r.model, []).append(r.price)
    got = analytics.approx_price_quantiles_by_model(spark, sf001).collect()
    assert {r.model for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.model])
        n = len(values)
        assert r.listings == n
        for q, p in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks, f"{p} is not a price of {r.model}"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_listings_within_five_percent(spark, sf001):
    exact = {r.keyword: (r.listings, r.sightings) for r in registry.listings_per_keyword(spark, sf001).collect()}
    for r in registry.approx_distinct_listings_per_keyword(spark, sf001).collect():
        listings, sightings = exact[r.keyword]
        assert abs(r.approx_listings - listings) <= 0.05 * listings
        assert r.sightings == sightings
    assert read_table(spark, sf001, "url_registry").select("keyword").distinct().count() == len(exact)
