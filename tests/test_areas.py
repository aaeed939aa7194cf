import numpy as np
import pytest

from tallymill.functions.distributions import chi_squared_upper_tail
from tallymill.operators.inference import kruskal_wallis, one_way_anova
from tallymill.plans import areas
from tallymill.plans.areas_sql import HOMES
from tallymill.sources.files import write_csv
from tallymill.sources.inline import create_inline_dataframe
from tests import brute_force
from tests.support import (
    assert_rows,
    get_query_plan,
    collect_rows,
    run_sql_to_pandas,
    make_input_table,
)


@pytest.fixture(scope="module")
def tables(any_tables):
    return any_tables


@pytest.fixture(scope="module")
def homes(tables):
    return run_sql_to_pandas(tables, HOMES)


def iter_valid_fits(homes, predictors):
    for area, rows in homes.dropna(subset=[*predictors, "price"]).groupby("area"):
        estimates, std_errors, rss, rank = brute_force.fit_ols(
            rows, predictors, "price"
        )
        tss = ((rows.price - rows.price.mean()) ** 2).sum()
        if rank > len(predictors) and tss > 0 and rss / tss >= 1e-9:
            yield area, rows, estimates, std_errors, 1 - rss / tss


def test_ranks_areas_from_csv_extract(spark, tmp_path):
    prices = {
        "b": [50.0] * 101,
        "a": [50.0] * 101,
        "few": [900.0, None] * 50,
        "": [None],
    }
    base_listing = {
        "room_type": "Entire home/apt",
        "zipcode": "2804",
        "square_feet": 100.0,
    }
    rows = [
        base_listing | {"neighbourhood_cleansed": area, "price": price}
        for area in prices
        for price in prices[area]
    ]
    rows += [
        base_listing,
        rows[0] | {"zipcode": "28"},
        rows[0] | {"room_type": "Private room"},
    ]
    column_names = [field.split()[0] for field in areas.EXTRACT_SCHEMA.split(",")]
    write_csv(
        make_input_table(spark, "listings", rows).select(*column_names),
        str(tmp_path / "extract"),
    )
    expected = [
        ("a", 101, 50.0, 9.2903, 1, 2, 1),
        ("b", 101, 50.0, 9.2903, 2, 3, 2),
        ("few", 100, 900.0, 9.2903, 3, 1, None),
        ("", 1, None, 9.2903, 4, None, None),
    ]
    assert_rows(areas.run_area_statistics(spark, str(tmp_path / "extract")), expected)


def test_room_type_anova(spark, tables):
    rows = run_sql_to_pandas(
        tables,
        "SELECT room_type, price FROM listings WHERE price < 100 AND zipcode LIKE '28_%'",
    ).dropna()
    num_groups = rows.room_type.nunique()
    anova_stats = (
        num_groups - 1,
        len(rows) - num_groups,
        *brute_force.anova(rows.price, rows.room_type),
    )
    expected = [
        (room_type, len(prices), prices.mean(), *anova_stats)
        for room_type, prices in rows.groupby("room_type").price
    ]
    assert_rows(areas.room_type_price_anova(spark, tables), expected)


@pytest.mark.parametrize(
    "rows", [[], [("a", 1.0), ("a", 2.0)], [("a", 0.1)] * 7 + [("b", 0.3)] * 11]
)
def test_anova_requires_two_groups_and_within_group_variance(spark, rows):
    anova = one_way_anova(spark.createDataFrame(rows, "g string, x double"), "g", "x")
    assert anova.f_statistic is None and anova.p_value is None


def test_room_type_kruskal_wallis(spark, tables):
    query = "SELECT room_type, price FROM listings WHERE price < 100 AND zipcode LIKE '28_%'"
    rows = run_sql_to_pandas(tables, query).dropna()
    count = len(rows)
    ties = rows.price.value_counts()
    ranks = rows.price.rank().groupby(rows.room_type)
    uncorrected = 12 / count / (count + 1) * (
        ranks.sum() ** 2 / ranks.size()
    ).sum() - 3 * (count + 1)
    statistic = uncorrected / (1 - (ties**3 - ties).sum() / (count**3 - count))
    dof = len(ranks) - 1
    kruskal_stats = dof, statistic, max(chi_squared_upper_tail(statistic, dof), 1e-12)
    expected = [
        (room_type, len(group_ranks), group_ranks.mean(), *kruskal_stats)
        for room_type, group_ranks in ranks
    ]
    assert_rows(areas.room_type_price_rank_test(spark, tables), expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [("a", 1), ("b", 2), ("c", 3), (None, 4)],
            [(g, 1, r + 1.0, 2, 2.0, np.exp(-1)) for r, g in enumerate("abc")],
        ),
        ([("a", 5), ("b", 5)], [(group, 1, 1.5, 1, None, None) for group in "ab"]),
        ([("a", 1), ("a", 2), ("b", None)], [("a", 2, 1.5, 0, None, None)]),
        ([], []),
    ],
)
def test_kruskal_wallis_on_small_inputs(spark, rows, expected):
    assert_rows(
        kruskal_wallis(
            create_inline_dataframe(spark, rows, "kind string, price int"),
            "kind",
            "price",
        ),
        expected,
    )


def test_priciest_areas_size_anova(spark, tables, homes):
    price_stats = homes.groupby("area").price.agg(["size", "mean"])
    top_areas = (
        price_stats[price_stats["size"] > 100]
        .sort_values("mean", ascending=False)
        .index[:5]
        .tolist()
    )
    homes_with_size = homes[homes.area.isin(top_areas)].dropna(subset="square_meters")
    expected = (
        top_areas,
        len(homes_with_size),
        homes_with_size.area.nunique(),
        *brute_force.anova(homes_with_size.square_meters, homes_with_size.area)[2:],
    )
    assert_rows(areas.priciest_areas_size_anova(spark, tables), [expected])


def test_three_bedroom_shares(spark, tables, homes):
    result_df = areas.three_bedroom_share_test(spark, tables)
    expected = [
        (area, len(bedrooms), int((bedrooms == 3).sum()))
        for area, bedrooms in homes.groupby("area").bedrooms
    ]
    assert_rows(result_df.select("area", "trials", "successes"), expected)
    assert result_df.where(
        "NOT (share BETWEEN ci_low AND ci_high AND p_value BETWEEN 1e-12 AND 1)"
    ).isEmpty()
    assert "EqualTo(room_type,Entire home/apt)" in get_query_plan(
        result_df
    ) and "description" not in get_query_plan(result_df)


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (areas.area_density_curves, "price"),
        (areas.area_size_density_curves, "square_meters"),
    ],
)
def test_density_curves_for_areas_with_nonzero_variance(
    spark, tables, homes, report, column
):
    values_by_area = {
        area: values.dropna()
        for area, values in homes.groupby("area")[column]
        if values.nunique() > 1
    }
    grid = np.linspace(
        min(map(min, values_by_area.values())),
        max(map(max, values_by_area.values())),
        512,
    )
    curves = dict(
        list(report(spark, tables).toPandas().sort_values("point").groupby("area"))
    )
    assert set(curves) == set(values_by_area)
    for area, values in values_by_area.items():
        _, exact_density = brute_force.kernel_density(values.to_numpy(), grid)
        assert np.allclose(curves[area][column], grid)
        assert (
            np.abs(curves[area].density - exact_density).max()
            <= 0.003 * exact_density.max()
        )


def test_price_regressions(spark, tables, homes):
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(areas.area_price_regression(spark, tables))
    }
    for model, predictors in areas.PRICE_MODELS.items():
        for area, rows, estimates, std_errors, r2 in iter_valid_fits(homes, predictors):
            dof = len(rows) - len(estimates)
            for term, estimate in estimates.items():
                *term_stats, ci_low, ci_high, actual_r2, adjusted_r2 = actual.pop(
                    (area, model, term)
                )
                t_value = estimate / std_errors[term]
                p_value = max(brute_force.f_survival(t_value**2, 1, dof), 1e-12)
                assert term_stats == pytest.approx(
                    [len(rows), estimate, std_errors[term], t_value, p_value],
                    abs=1e-9,
                    rel=1e-7,
                )
                assert (ci_low + ci_high) / 2 == pytest.approx(estimate, abs=1e-7)
                assert brute_force.f_survival(
                    ((ci_high - estimate) / std_errors[term]) ** 2, 1, dof
                ) == pytest.approx(0.05)
                assert (actual_r2, adjusted_r2) == pytest.approx(
                    (r2, 1 - (1 - r2) * (len(rows) - 1) / dof)
                )
    assert not actual


def test_stepwise_paths(spark, tables, homes):
    expected = []
    for area, rows, *_ in iter_valid_fits(homes, areas.PRICE_PREDICTORS):
        for step, (aic, term, terms, _, rss) in enumerate(
            brute_force.select_stepwise(rows, areas.PRICE_PREDICTORS, "price", True)
        ):
            expected.append(
                (
                    area,
                    step,
                    "add" if term in terms else "drop" if term else "start",
                    term,
                    terms,
                    rss,
                    aic,
                )
            )
    assert_rows(areas.price_stepwise_selection(spark, tables), expected)
