"""Tests that models beat naive baselines on the holdout period and that holdout data does not leak into training."""

import random
from collections import Counter

import numpy as np
import pytest

from keytrail.functions import times
from keytrail.models import automated_traffic, topics
from keytrail.models.conversion import search_conversion_model
from keytrail.models.forecast import (
    STORED_LOG_LAST_WEEK,
    engine_revenue_forecast,
    forecast_revenue,
)
from keytrail.models.hidden_keywords import hidden_keyword_model
from keytrail.models.keyword_value import (
    keyword_value_model,
    score_keyword_value,
    train_keyword_value,
)
from keytrail.models.recommendations import (
    keyword_product_recommendations,
    recommend_products,
)
from keytrail.models.segments import FIGURES, visitor_segments
from keytrail.models.training import STORED_LOG_CUTOFF
from keytrail.schema import ENGINE, KEYWORD
from tests import samples
from tests.samples import hit, purchase, search
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_hits_df,
    run_concurrently,
)

CUTOFF = times.date_to_epoch_seconds(STORED_LOG_CUTOFF)


@pytest.fixture(scope="module")
def shop(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def searches(shop):
    return run_reference_sql("journey_searches", shop).to_pandas()


def test_conversion_model_auc_and_log_loss(spark, shop):
    scored = search_conversion_model(spark, shop).toPandas()
    labels = scored.credited
    probabilities = scored.probability
    auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()

    def log_loss(predicted):
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    assert auc > 0.62 and log_loss(probabilities) < log_loss(labels.mean())


def test_keywords_with_higher_predicted_value_earn_more_revenue(spark, shop, searches):
    scored = keyword_value_model(spark, shop).toPandas()
    mean = np.average(scored.expected_value, weights=scored.searches)
    train_mean = (
        searches.revenue[searches.purchase_second < CUTOFF].sum()
        / (searches.hit_second < CUTOFF).sum()
    )
    group_totals = scored.groupby(scored.expected_value > mean)[
        ["revenue", "searches"]
    ].sum()
    low, high = group_totals.revenue / group_totals.searches
    assert mean == pytest.approx(train_mean, rel=0.15) and high > 1.3 * low


def test_hidden_keyword_model_beats_majority_class_baseline(spark, shop):
    labeled = (
        hidden_keyword_model(spark, shop)
        .where(f"{KEYWORD} NOT IN ('', '<error>')")
        .toPandas()
    )
    assert (labeled[KEYWORD] == labeled.guessed_keyword).sum() > 4 * labeled[
        KEYWORD
    ].value_counts().max()


def test_recommendations_beat_bestseller_baseline(spark, shop, searches):
    lines = run_reference_sql("list_lines", shop).to_pandas()
    baskets = (
        lines[lines.revenue > 0]
        .dropna(subset="product_name")
        .groupby("product_list")
        .product_name.agg(set)
    )
    orders = searches[searches.credited & searches.is_known].join(
        baskets, on="purchase_list", how="inner"
    )
    train = orders[orders.purchase_second < CUTOFF]
    bestsellers = {
        name
        for name, _ in Counter(
            name for basket in train.product_name for name in basket
        ).most_common(5)
    }

    ranked = (
        keyword_product_recommendations(spark, shop)
        .toPandas()
        .sort_values("place")
        .groupby(KEYWORD)
    )
    recs = ranked.product_name.agg(set)
    assert set(recs.map(len)) == {5} and ranked.score.is_monotonic_decreasing.all()
    holdout = orders[
        (orders.purchase_second >= CUTOFF) & orders[KEYWORD].isin(recs.index)
    ]
    correct = sum(
        bool(basket & recs[kw])
        for kw, basket in zip(holdout[KEYWORD], holdout.product_name, strict=True)
    )
    assert correct > 1.5 * sum(
        bool(basket & bestsellers) for basket in holdout.product_name
    )


def test_recommendations_match_brute_force_top_k(spark):
    # "all-rounder" is outsold by 20 products for each individual word, but ranks first for all three words combined.
    rng = random.Random(0)
    colours = ("red", "green", "blue")
    orders = [
        (word, [f"{word} {n}" for n in range(20)]) for word in colours for _ in range(5)
    ]
    orders += [(word, ["all-rounder"]) for word in colours for _ in range(4)] + [
        ("red green blue", ["own"])
    ]
    orders += [("popular", [f"popular {n}" for n in range(20)])] * 15
    orders += [
        (" ".join(rng.sample("abcdefg", 2)), rng.sample("hijklmnopqrstuvwxyz", 2))
        for _ in range(200)
    ]

    def score(keyword, product):
        predicates = [
            lambda _: True,
            keyword.__eq__,
            *(lambda kw, w=w: w in kw.split() for w in keyword.split()),
        ]
        cohorts = (
            [basket for kw, basket in orders if predicate(kw)]
            for predicate in predicates
        )
        return round(
            sum(
                sum(product in basket for basket in cohort) / (len(cohort) + 10)
                for cohort in cohorts
            ),
            9,
        )

    products, expected = {product for _, basket in orders for product in basket}, []
    for keyword in dict(orders):
        top_products = sorted(
            (-score(keyword, product), product) for product in products
        )[:5]
        expected += [
            (keyword, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(top_products, 1)
        ]
    assert ("red green blue", 1, "all-rounder") in [row[:3] for row in expected]
    rows = [
        (keyword, ",".join(f"c;{product};1;1" for product in basket))
        for keyword, basket in orders
    ]
    assert_same_rows(
        recommend_products(
            spark.createDataFrame(rows, [KEYWORD, "purchase_product_list"])
        ),
        expected,
    )


def test_larger_order_increases_keyword_value(spark, tmp_path):
    def train_and_score(max_revenue):
        sales = [("a", 10.0), ("b", 10.0), ("a", 0.0), ("b", 0.0)] * 20 + [
            ("a", max_revenue),
            ("b", 10.0),
        ]
        searches_df = spark.createDataFrame(
            [("e", *sale) for sale in sales], [ENGINE, KEYWORD, "revenue"]
        )
        train_keyword_value(searches_df, f"{tmp_path}/{max_revenue}")
        scored = score_keyword_value(
            searches_df, f"{tmp_path}/{max_revenue}"
        ).toPandas()
        assert scored.expected_value.sum() == pytest.approx(scored.revenue.sum())
        return scored.groupby(KEYWORD).expected_value.mean()

    baseline = train_and_score(1e4)
    increased = train_and_score(1e6)
    assert increased.a / increased.b > 1.05 * baseline.a / baseline.b > 1.05


def test_forecast_uses_revenue_attributed_months_earlier(spark, parser):
    hits_df = make_hits_df(
        spark, [search(-90 * times.DAY, "tent"), purchase(-90 * times.DAY, 50)]
    )
    forecast = forecast_revenue(hits_df, parser, STORED_LOG_LAST_WEEK).toPandas()
    assert len(forecast) == 21 and set(
        forecast[forecast.forecast_revenue > 0][ENGINE]
    ) == {"seek.example"}


def test_forecast_mae_is_within_tolerance_of_monthly_mean_baseline(
    spark, shop, searches
):
    forecast = engine_revenue_forecast(spark, shop).toPandas()
    age_seconds = (
        times.date_to_epoch_seconds(STORED_LOG_LAST_WEEK) - searches.purchase_second
    )
    daily_means = (
        searches[age_seconds.between(1, 28 * times.DAY)].groupby(ENGINE).revenue.sum()
        / 28
    )
    mae = (forecast.actual_revenue - forecast.forecast_revenue).abs().mean()
    baseline_mae = (
        (forecast.actual_revenue - forecast[ENGINE].map(daily_means)).abs().mean()
    )
    assert len(forecast) == 21 and mae < 1.1 * baseline_mae


def test_segments_have_low_within_cluster_variance(spark, shop):
    visitors = visitor_segments(spark, shop).toPandas()
    points = np.log1p(visitors[list(FIGURES)].clip(lower=0))
    points = (points - points.mean()) / points.std(ddof=0)
    distances = (
        (
            points.to_numpy()[:, None]
            - points.groupby(visitors.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert set(visitors.segment) == set(range(5))
    assert (distances.argmin(axis=1) == visitors.segment).mean() > 0.99
    assert distances.min(axis=1).sum() < 0.3 * (points.to_numpy() ** 2).sum()


def test_identical_visitors_share_a_segment(spark, tmp_path):
    hits = [
        row
        for ip in ("a", "b", None)
        for row in (search(0, "k", ip), purchase(1, -5, ip))
    ]
    expected = [(ip, 2, 1, 1, -5, 0) for ip in "ab"]
    assert_same_rows(
        visitor_segments(spark, samples.write_tables(tmp_path, hits)), expected
    )


def test_fewer_distinct_feature_vectors_than_segments(spark, tmp_path):
    hits = [
        hit(0, "a"),
        hit(0, "b"),
        search(0, "k", "c"),
        search(0, "k", "d"),
        purchase(0, 9, "e"),
    ]
    segments = dict(
        visitor_segments(spark, samples.write_tables(tmp_path, hits))
        .select("ip", "segment")
        .collect()
    )
    assert (
        segments["a"] == segments["b"]
        and segments["c"] == segments["d"]
        and len(set(segments.values())) == 3
    )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (search_conversion_model, ("ip", "hit_time_gmt", KEYWORD, "probability")),
        (keyword_value_model, (ENGINE, KEYWORD, "expected_value")),
        (hidden_keyword_model, ("pagename", "guessed_keyword")),
        (keyword_product_recommendations, (KEYWORD, "place", "product_name", "score")),
        (engine_revenue_forecast, (ENGINE, "forecast_date", "forecast_revenue")),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_future_hits_do_not_leak_into_predictions(spark, tmp_path, model, columns):
    end = 12 * times.DAY
    hits = [
        row
        for row in samples.make_edge_case_hits()
        if not str(samples.START + end) <= (row["hit_time_gmt"] or "") < "2"
    ]
    future_hits = [purchase(end, 9999, ip) for ip in {row["ip"] for row in hits}]
    dirs = samples.write_tables(tmp_path / "without", hits), samples.write_tables(
        tmp_path / "with", hits + future_hits
    )
    runs = run_concurrently(spark, [(model, data_dir) for data_dir in dirs])
    baseline, with_future_hits = (run.result().select(columns) for run in runs)
    assert len(baseline) > 0 and baseline[columns[-1]].null_count == 0
    assert_same_rows(with_future_hits, baseline)


def test_topics_group_keywords_by_landing_page(spark, parser):
    keywords_by_page = {
        "Garden Tools": ("rake", "spade", "spaed"),
        "Kitchen Ware": ("pan", "kettle", "ketle"),
    }
    hits = [
        search(0, keyword, keyword, pagename=page, products=f"{page};x;1;;")
        for page, keywords in keywords_by_page.items()
        for keyword in keywords
    ]
    hits += [purchase(1, 8, "rake"), search(0, " ", None)]
    assigned_df = topics.assign_topics(make_hits_df(spark, hits), parser, topics=2)
    summary_df = topics.revenue_by_topic(assigned_df).select(
        "top_keywords", "keywords", "revenue", "revenue_share"
    )
    assert_same_rows(
        summary_df, [("rake, spade, spaed", 3, 8, 1), ("ketle, kettle, pan", 3, 0, 0)]
    )


def test_topics_group_keywords_by_sparse_purchases(spark, parser):
    categories = {
        "aa": "Garden",
        "bb": "Garden",
        "cc": "Garden",
        "dd": "Kitchen",
        "ee": "Kitchen",
        "ff": "Kitchen",
    }
    hits = [search(second, kw, kw) for kw in categories for second in range(40)]
    hits += [
        hit(99, kw, "1", products=f"{category};x;1;5,{category} Sale;y;1;5")
        for kw, category in categories.items()
    ]
    summary_df = topics.revenue_by_topic(
        topics.assign_topics(make_hits_df(spark, hits), parser, topics=2)
    )
    assert_same_rows(
        summary_df.select("top_keywords"), [("aa, bb, cc",), ("dd, ee, ff",)]
    )


def test_topic_totals_reconcile_with_known_searches(spark, odd_dir):
    known = run_reference_sql("journey_searches", odd_dir).to_pandas().query("is_known")
    actual = topics.keyword_topics(spark, odd_dir).toPandas()
    assert (actual.searches.sum(), actual.keywords.sum()) == (
        len(known),
        known[KEYWORD].nunique(),
    )
    assert actual.revenue.sum() == pytest.approx(known.revenue.sum())


def test_flags_bots_but_not_shared_gateway_ip(spark, tmp_path, monkeypatch):
    def make_human_hits(user_id, ip):
        clicks = [
            hit(40 * click, ip, "12" if click == 2 else None)
            for click in range(1, 2 + user_id % 9)
        ]
        return [
            row | {"user_agent": f"Browser {user_id}"}
            for row in (search(0, "tent", ip), *clicks)
        ]

    hits = [
        row
        for i in range(400)
        for row in make_human_hits(i, str(i)) + make_human_hits(i, "gateway")
    ]
    hits += [
        hit(second, "declared", user_agent="Samplebot/1.0") for second in range(300)
    ]
    hits += [
        hit(second * 2, "disguised", user_agent="Browser 1") for second in range(300)
    ]
    hits += [search(second * 600, "paid click", "clicker") for second in range(150)]
    hits += [hit(None, "untimed"), hit(0, None)]
    data_dir = samples.write_tables(tmp_path, hits)

    scores_df = automated_traffic.automated_traffic_scores(spark, data_dir)
    assert_same_rows(
        scores_df.where("is_automated").select("ip"),
        [("declared",), ("disguised",), ("clicker",)],
    )
    assert scores_df.where("score BETWEEN 0 AND 1").count() == 405
    assert_same_rows(
        automated_traffic.human_keyword_report(spark, data_dir),
        [("seek.example", "tent", 0)],
    )

    monkeypatch.setattr(automated_traffic, "fits_one_task", lambda rows: False)
    assert_same_rows(
        automated_traffic.human_keyword_report(spark, data_dir),
        [("seek.example", "tent", 0)],
    )
