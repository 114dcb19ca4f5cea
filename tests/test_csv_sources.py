"""Raw exports in CSV with their original headers.

The rows below are made up for the tests.
"""

from __future__ import annotations

from fleetpulse.operators.cleaning import clean_orders
from fleetpulse.schema import RAW_COLUMNS
from fleetpulse.sources.orders import read_raw_orders

HEADER = (
    "ID,Delivery_person_ID,Delivery_person_Age,Delivery_person_Ratings,Restaurant_latitude,"
    "Restaurant_longitude,Delivery_location_latitude,Delivery_location_longitude,Order_Date,"
    "Time_Orderd,Time_Order_picked,Weather_conditions,Road_traffic_density,Vehicle_condition,"
    "Type_of_order,Type_of_vehicle,multiple_deliveries,Festival,City,Time_taken (min)"
)

ROWS = [
    '0x1,C1,30,4.5,1.0,2.0,1.1,2.1,12-02-2024,9:05,09:15,Fog ,Jam ,1,Meal ,scooter ,0,No ,Urban ,(min) 24',
    '0x2,C2,NaN,NaN,1.0,2.0,1.1,2.1,1-3-2024,21:55,22:05,Sunny,Low,1,Snack,motorcycle,0,No,NaN,30',
    '0x3,"C,3",31,4.0,1.0,2.0,1.1,2.1,02-03-2024,0.458333333,10:00,Sunny,Low,1,Snack,motorcycle,0,No,Metro,30',
]


def test_csv_headers_map_to_canonical_names_and_text_is_kept(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text("\n".join([HEADER, *ROWS]) + "\n")
    raw = read_raw_orders(spark, str(path))
    assert raw.columns == list(RAW_COLUMNS)
    rows = {r.order_id: r for r in raw.collect()}
    assert rows["0x1"].weather == "Fog " and rows["0x1"].time_taken == "(min) 24"
    assert rows["0x2"].courier_age is None and rows["0x2"].rating is None and rows["0x2"].city is None
    assert rows["0x3"].courier_id == "C,3"
    clean = {r.order_id: r for r in clean_orders(raw).collect()}
    assert sorted(clean) == ["0x1"]
    assert clean["0x1"].time_ordered == "09:05:00" and clean["0x1"].traffic == "Jam "


def test_missing_required_column_is_an_error(spark, tmp_path):
    import pytest

    path = tmp_path / "raw.csv"
    header = HEADER.replace(",Festival", "")
    row = ROWS[0].replace(",No ,Urban", ",Urban")
    path.write_text(header + "\n" + row + "\n")
    with pytest.raises(ValueError, match="festival"):
        read_raw_orders(spark, str(path))
