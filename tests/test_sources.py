import os

import pytest
from panelcast.sources.tables import read_panel_csv, read_table, write_panel_csv


def test_csv_cache_round_trip(spark, sf0001, scratch_dir):
    readings = read_table(spark, sf0001, "panel_readings")
    path = os.path.join(scratch_dir, "cache")
    write_panel_csv(readings, path)
    back = read_panel_csv(spark, path)
    assert [f.dataType for f in back.schema] == [f.dataType for f in readings.schema]
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_csv_timestamps_keep_their_offset(spark, scratch_dir):
    path = os.path.join(scratch_dir, "x.csv")
    os.makedirs(path)
    header = "station_id,ts,temperature_2m,relative_humidity_2m,dew_point_2m,surface_pressure,wind_speed_10m,wind_direction_10m,precipitation,cloud_cover,boundary_layer_height,shortwave_radiation,pm2_5,pm10,nitrogen_dioxide,ozone,city,received_at"
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write(header + "\n1,2023-01-01 07:00:00+07:00,,,,,,,,,,,12.5,,,,hanoi,2023-01-01 08:00:00+07:00\n")
    row = read_panel_csv(spark, path).first()
    assert row.ts.isoformat().startswith("2023-01-01T00:00") and row.pm2_5 == 12.5


def test_missing_csv_is_an_error(spark, scratch_dir):
    with pytest.raises(Exception):
        read_panel_csv(spark, os.path.join(scratch_dir, "absent")).collect()
