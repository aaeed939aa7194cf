"""Test reports on small synthetic datasets against manually calculated results."""

from tallymill.plans import areas, houses, listings
from tests.support import assert_rows, write_tables

BASE_LISTING = {
    "room_type": "Entire home/apt",
    "zipcode": "28001",
    "neighbourhood_cleansed": "Sol",
    "bedrooms": 1.0,
}


def test_price_box_plot_statistics(spark, tmp_path):
    prices = [1, 40, 42, 44, 46, 48, 50, 52, 54, 56, 200, 200, None, 60]
    rows = [BASE_LISTING | {"price": price} for price in prices] + [
        BASE_LISTING | {"room_type": "Private room", "price": 30}
    ]
    data_dir = write_tables(spark, tmp_path, listings=rows)
    # The quartiles are the 4th, 7th and 10th of 13 sorted non-null prices, so the IQR fences are 44 - 18 and 56 + 18.
    box_stats = 13, 40.0, 44.0, 50.0, 56.0, 60.0, 3
    expected = [
        ("Entire home/apt", *box_stats, [1.0, 200.0]),
        ("Private room", 1, *[30.0] * 5, 0, []),
    ]
    assert_rows(listings.price_box_summary(spark, data_dir), expected)
    expected_outlier_rows = [
        ("Sol", 1.0, *box_stats, 1.0, 1),
        ("Sol", 1.0, *box_stats, 200.0, 2),
    ]
    assert_rows(areas.area_bedroom_price_boxes(spark, data_dir), expected_outlier_rows)


def test_area_histogram_counts_and_densities(spark, tmp_path):
    complete_listing = BASE_LISTING | {
        "accommodates": 2,
        "bathrooms": 1.0,
        "square_feet": 500.0,
    }
    rows = [complete_listing | {"bedrooms": bedrooms} for bedrooms in (0, 0, 1, 6)] + [
        BASE_LISTING | {"bedrooms": 50}
    ]
    histogram_df = areas.area_size_bedroom_histograms(
        spark, write_tables(spark, tmp_path, listings=rows), bins=3
    )
    expected_bins = [
        (0, 0.0, 2.0, 3, 3 / 8),
        (1, 2.0, 4.0, 0, 0.0),
        (2, 4.0, 6.0, 1, 1 / 8),
    ]
    assert_rows(histogram_df, [("Sol", "bedrooms", *row) for row in expected_bins])


def test_postcode_area_counts(spark, tmp_path):
    locations = [
        ("28004", "Sol"),
        ("2804", "Sol"),
        ("28004", "Goya"),
        ("28001", "Goya"),
        ("28", "Sol"),
        ("28001", None),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        listings=[
            {"zipcode": zipcode, "neighbourhood_cleansed": area}
            for zipcode, area in locations
        ],
    )
    expected = [
        ("28004", "Sol", 2, 3, 2),
        ("28004", "Goya", 1, 3, 2),
        ("28001", "Goya", 1, 1, 1),
    ]
    assert_rows(listings.postcode_area_counts(spark, data_dir), expected)


def test_house_regression_metrics_and_year_series_lookup(spark, tmp_path):
    # Training prices are 100 per square foot plus 10 per year. The two test houses have residuals of +30 and -10.
    sales = [
        (1, 10, 1990, 20_900),
        (2, 20, 1990, 21_900),
        (3, 10, 2000, 21_000),
        (5, 30, 2000, 23_030),
    ]
    sales += [(10, 30, 2000, 22_990), (11, 30, None, 1)]
    columns = ("house_id", "gr_liv_area", "year_built", "sale_price")
    data_dir = write_tables(
        spark, tmp_path, house_prices=[dict(zip(columns, sale)) for sale in sales]
    )
    expected_train = "train", 3, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 63_800 / 3, 63_800 / 3
    expected_test = (
        "test",
        2,
        1000.0,
        500.0,
        500**0.5,
        20.0,
        20.0,
        1 - 500 / 400,
        23_000.0,
        23_010.0,
    )
    assert_rows(
        houses.house_regression_report(spark, data_dir), [expected_train, expected_test]
    )
    assert_rows(
        houses.house_year_series_lookup(spark, data_dir),
        [(1990, 2, None, False, -16, 23), (2000, 3, 26, True, -16, 23)],
    )
