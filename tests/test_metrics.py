"""Test that the sales model validates requests and that query routing never changes results."""

from datetime import date, datetime

import pytest

from tests.compare import assert_rows
from tests.rows import NOW, make_dataframe, make_sale
from tillflow.functions.times import Period, parse_time_zone
from tillflow.operators import upkeep
from tillflow.operators.history import LANDED_WITHOUT_ID
from tillflow.operators.metric_requests import Filter, InvalidRequestError, Request
from tillflow.operators.metrics import PREAGGREGATE, SalesModel
from tillflow.schemas import COLD_SALE
from tillflow.sources import exports
from tillflow.warehouse import Warehouse

MARCH = Period.months(202503, 202503)


@pytest.fixture
def model(spark):
    sales = [
        make_sale(
            region="HN", total_amount=10.0, timestamp=datetime(2025, 3, 17, 16, 59)
        ),
        make_sale(region="HN", total_amount=None, timestamp=datetime(2025, 3, 17, 17)),
        make_sale(region="HCM", total_amount=40.0),
        make_sale(region=None, total_amount=100.0, timestamp=None),
    ]
    return SalesModel(make_dataframe(spark, sales, COLD_SALE))


@pytest.mark.parametrize(
    ("asked", "source"),
    [
        (Request(), "rollup"),
        (Request(dimensions=["category"], grain="hour", period=MARCH), "rollup"),
        (Request(grain="week", zone=parse_time_zone("+07:00")), "rollup"),
        (
            Request(grain="quarter", filters=[Filter("region", "notEquals", ["HN"])]),
            "rollup",
        ),
        (
            Request(dimensions=["region"], filters=[Filter("tx_count", "gt", [30])]),
            "rollup",
        ),
        (Request(dimensions=["store_type"]), "raw"),
        (Request(dimensions=["timestamp"]), "raw"),
        (Request(filters=[Filter("product_name", "set")]), "raw"),
        (Request(grain="minute"), "raw"),
        (Request(period=Period(NOW)), "raw"),
        (Request(period=Period.closed(MARCH.start, datetime(2025, 3, 18))), "raw"),
        (Request(grain="day", zone=parse_time_zone("+05:30")), "raw"),
        (Request(grain="day", zone=parse_time_zone("Asia/Kathmandu")), "raw"),
    ],
)
def test_routes_to_rollup_only_when_results_are_exact(spark, odd_dir, asked, source):
    sales_df = exports.history(spark, odd_dir)
    rollup_model = SalesModel(sales_df, PREAGGREGATE.of(sales_df))
    assert rollup_model.source_for(asked) == source
    assert_rows(rollup_model.load(asked), SalesModel(sales_df).load(asked))


def test_warehouse_model_combines_both_rollups_at_the_cutoff(spark, tmp_path, odd_dir):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.load(exports.hot(spark, odd_dir), exports.history(spark, odd_dir))
    rollup_model = warehouse.model(datetime(2025, 3, 1))
    request = Request(dimensions=["region"], grain="day")
    assert rollup_model.source_for(request) == "rollup"
    assert_rows(
        rollup_model.load(request), SalesModel(rollup_model.sales).load(request)
    )
    assert warehouse.model(NOW).source_for(request) == "raw"


def test_default_model_reads_up_to_date_preaggregates_after_every_change(
    spark, tmp_path, odd_dir
):
    hot_df = exports.hot(spark, odd_dir)
    landed_df = exports.landed(spark, odd_dir)
    operations = [
        lambda warehouse: None,
        lambda warehouse: warehouse.load(hot_df, exports.history(spark, odd_dir)),
        lambda warehouse: warehouse.expire(NOW),
        lambda warehouse: (
            warehouse.hot.append(hot_df),
            warehouse.historical.table.append(landed_df),
        ),
        lambda warehouse: upkeep.expire(warehouse.hot, NOW),
        lambda warehouse: warehouse.historical.merge(
            landed_df, warehouse.table("aside", LANDED_WITHOUT_ID)
        ),
        lambda warehouse: (warehouse.hot.append(hot_df), warehouse.compact(NOW)),
        lambda warehouse: (
            warehouse.hot.append(hot_df),
            upkeep.compact_files(warehouse.hot),
        ),
    ]
    request = Request(dimensions=["region", "category"], grain="hour")
    for operation in operations:
        operation(Warehouse(spark, tmp_path))
        model = Warehouse(spark, tmp_path).model()
        assert all(
            "/preaggregate/" in path for path in model.load(request).inputFiles()
        )
        assert_rows(model.load(request), SalesModel(model.sales).load(request))


@pytest.mark.parametrize(
    ("condition", "regions"),
    [
        (Filter("region", "equals", ["HN", "DN"]), ["HN"]),
        (Filter("region", "equals", []), []),
        (Filter("region", "notEquals", ["HN"]), ["HCM", None]),
        (Filter("region", "contains", ["C", "%"]), ["HCM"]),
        (Filter("region", "notContains", ["C"]), ["HN", None]),
        (Filter("region", "startsWith", ["H"]), ["HN", "HCM"]),
        (Filter("region", "endsWith", ["N"]), ["HN"]),
        (Filter("region", "notSet"), [None]),
        (Filter("revenue", "gte", ["40"]), ["HCM", None]),
        (Filter("avg_basket", "lte", [10]), ["HN"]),
        (Filter("timestamp", "gt", ["2025-03-17T17:00:00"]), ["HCM"]),
    ],
)
def test_filters(model, condition, regions):
    result_df = model.load(Request([], ["region"], filters=[condition]))
    assert_rows(result_df, [(region,) for region in regions])


def test_json_request_in_local_time(model):
    request_body = {
        "measures": [
            "PosTransactions.transactionCount",
            "PosTransactions.avgBasketSize",
        ],
        "timeDimensions": [
            {
                "dimension": "PosTransactions.timestamp",
                "granularity": "day",
                "dateRange": ["2025-03-17T23:59:00", "2025-03-18"],
            }
        ],
        "timezone": "Asia/Ho_Chi_Minh",
        "order": {"PosTransactions.timestamp": "desc"},
    }
    expected = [(date(2025, 3, 18), 2, 40.0), (date(2025, 3, 17), 1, 10.0)]
    assert model.load(Request.from_dict(request_body)).collect() == expected
    assert (
        model.load(Request.from_dict(request_body | {"limit": 1})).collect()
        == expected[:1]
    )


@pytest.mark.parametrize(
    "asked",
    [
        {},
        {"dimensions": ["pos_id"]},
        {"measures": ["profit"]},
        {"measures": ["region"]},
        {"measures": ["revenue", "revenue"]},
        {"measures": ["revenue"], "segments": ["big"]},
        {"measures": ["revenue"], "order": {"region": "asc"}},
        {"measures": ["revenue"], "filters": [{"member": "pos_id", "operator": "set"}]},
        {
            "measures": ["revenue"],
            "filters": [{"member": "region", "operator": "like"}],
        },
        {"measures": ["revenue"], "timeDimensions": [{"granularity": "decade"}]},
        {"measures": ["revenue"], "timeDimensions": [{"dateRange": "yesterday"}]},
    ],
)
def test_invalid_requests_are_rejected(asked):
    with pytest.raises(InvalidRequestError):
        Request.from_dict(asked)
