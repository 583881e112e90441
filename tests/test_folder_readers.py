"""Test listing and reading cache directories and GeoJSON files on the executors.

All corrupt files in these tests are synthetic.
"""

import gzip
import io
import json
import tracemalloc
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow import FileCache, Geography, Workspace, schemas
from gaugeflow.queries.parsing import state_from_json
from gaugeflow.queries.selection import select_by_projected_layer
from gaugeflow.sources import file_cache
from gaugeflow.sources.feature_pages import iter_feature_pages
from gaugeflow.sources.geojson import (
    PAGE_SIZE,
    layer_rings,
    parse_layers,
    read_layer_files,
)
from gaugeflow.sources.listing import list_files
from gaugeflow.sources.tables import create_literal_table, read_table
from tests.helpers import assert_rows, at, collect_sorted_rows, station, write_table

JSON_SCALARS = (
    st.none() | st.booleans() | st.floats(allow_nan=False, allow_infinity=False)
)
JSON_STRINGS = st.text('a{}[],:"\\ é🙂', max_size=25)
JSON_VALUES = st.recursive(
    JSON_SCALARS | JSON_STRINGS,
    lambda children: st.lists(children) | st.dictionaries(JSON_STRINGS, children),
    max_leaves=8,
)


def read_feature_pages(text, page_size):
    return list(iter_feature_pages(lambda: io.BytesIO(text.encode()), page_size))


def plot(number):
    ring = [[number, 0], [number + 1, 0], [number, 1], [number, 0]]
    geometry = {"type": "Polygon", "coordinates": [ring]}
    return {
        "type": "Feature",
        "properties": {"name": f"plot {number}"},
        "geometry": geometry,
    }


def write_files(base_dir, contents):
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)


def test_list_files_includes_empty_hidden_and_special_character_files(spark, tmp_path):
    matching_files = {
        "a/x/1.json": b"",
        "a/y z/.2.json": b"{}",
        "a/é%20/[3]+#?.json": b"1",
    }
    other_files = {
        "a/x/1.txt": b"",
        "a/4.json": b"",
        "b/x/5.json": b"",
        "a/x/6.json/7.json": b"",
    }
    write_files(tmp_path / "my 100% cache", matching_files | other_files)
    files_df = list_files(spark, f"{tmp_path}/my 100% cache", "a/*/*.json")
    assert dict(collect_sorted_rows(files_df, "file_path", "size")) == {
        k: len(v) for k, v in matching_files.items()
    }
    assert list_files(spark, str(tmp_path), "absent/*").isEmpty()


def test_cache_import_quarantines_empty_files_and_splits_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_cache, "BYTES_PER_SHARE", 4000)
    cache_dir = tmp_path / "cache"
    timestamps = [at(1, hour) for hour in range(1000)]
    corrupt_files = {
        "meta/chuva/B.json": b"",
        "meta/cota/C.json": b"\xff\xfe",
        "observations/chuva/.B.parquet.part": b"",
        "observations/chuva/C.parquet": b"",
    }
    write_files(
        cache_dir,
        corrupt_files | {"meta/chuva/_A.json": b'{"code": "_A", "variable": "chuva"}'},
    )
    readings = {
        "datetime": pa.array(timestamps, pa.timestamp("ns")),
        "value": pa.array(range(1000), pa.float32()),
        "station_code": pa.array(["_A"] * 1000, pa.large_string()),
    }
    pq.write_table(
        pa.table(readings),
        cache_dir / "observations/chuva/_A.parquet",
        row_group_size=400,
    )

    cache = FileCache.in_folder(spark, cache_dir)
    workspace = Workspace(spark, f"{tmp_path}/work")
    for df in (cache.state_files, cache.readings, cache.leftovers):
        assert not any(str(cache_dir) in file for file in df.inputFiles())
    workspace.adopt_file_cache(cache)
    quarantined_df = spark.read.schema("file_path string").parquet(
        f"{workspace.folder}/quarantine/*/*"
    )
    assert collect_sorted_rows(quarantined_df, "file_path") == [
        (name,) for name in corrupt_files
    ]
    imported_df = workspace.archive.adopted_readings()
    assert collect_sorted_rows(imported_df, "datetime", "value") == list(
        zip(timestamps, range(1000))
    )
    assert cache.readings.count() == 1000
    assert collect_sorted_rows(workspace.archive.adopted_state(), "station_code") == [
        ("_A",)
    ]


def test_state_import_from_directory_matches_import_from_table(
    spark, tmp_path, data_dir
):
    files = collect_sorted_rows(read_table(spark, data_dir, "state_files"))
    write_files(tmp_path, {path: body.encode() for path, body in files})
    assert_rows(
        state_from_json(spark, "", cache_dir=tmp_path), state_from_json(spark, data_dir)
    )


def test_corrupt_readings_file_fails_import_before_state_is_written(spark, tmp_path):
    state = b'{"code": "A", "variable": "chuva"}'
    write_files(
        tmp_path, {"meta/chuva/A.json": state, "observations/chuva/A.parquet": b"PAR1"}
    )
    workspace = Workspace(spark, f"{tmp_path}/work")
    with pytest.raises(Exception, match="Cannot read the readings in .*A.parquet"):
        workspace.adopt_file_cache(str(tmp_path))
    assert workspace.archive.adopted_state().isEmpty()


@settings(deadline=None)
@given(
    st.lists(JSON_VALUES),
    JSON_VALUES,
    st.integers(1, 200),
    st.sampled_from([None, 1]),
    st.booleans(),
)
def test_pagination_preserves_features_and_metadata(
    features, crs, page_size, indent, ensure_ascii
):
    document = {
        "type": "FeatureCollection",
        "links": [crs],
        "features": features,
        "crs": crs,
    }
    text = json.dumps(document, indent=indent, ensure_ascii=ensure_ascii)
    seen_features = []
    for page in read_feature_pages(text, page_size):
        body = json.loads(page["body"])
        assert (body["type"], body["crs"]) == ("FeatureCollection", crs)
        assert page["features_before"] == len(seen_features)
        assert page["digest"] == sha256(text.encode()).hexdigest()
        seen_features += body["features"]
    assert seen_features == features


def test_malformed_file_yields_no_features():
    text = json.dumps(
        {"type": "FeatureCollection", "features": [plot(1), plot(2)], "bbox": 1.5}
    )
    truncated_texts = [text[:length] for length in range(len(text))]
    edits = [
        ("1.5", "NaN"),
        ("}, {", "} {"),
        ("}]", "},]"),
        ('"bbox"', "1"),
        ("1.5}", "1.5}}"),
    ]
    for malformed_text in [
        *truncated_texts,
        *(text.replace(*edit) for edit in edits),
        f"[{text}]",
    ]:
        assert [page["body"] for page in read_feature_pages(malformed_text, 40)] == [""]


@pytest.mark.parametrize("first", ["null", "nonsense"])
def test_peak_memory_depends_on_page_size_not_file_size(tmp_path, first):
    features = ",".join(
        [first, *(json.dumps(plot(number)) for number in range(30_000))]
    )
    (file := tmp_path / "large").write_text(f'{{"features": [{features}]}}')
    tracemalloc.start()
    page_sizes = [
        len(page["body"])
        for page in iter_feature_pages(lambda: file.open("rb"), 20_000)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(features) / 10 and max(page_sizes) < 21_000
    assert sum(page_sizes) > len(features) if first == "null" else page_sizes == [0]


def test_paged_and_whole_file_reads_give_same_rings_digests_and_rejects(
    spark, tmp_path, data_dir
):
    files = [
        *collect_sorted_rows(read_table(spark, data_dir, "layer_files")),
        ("no bytes", ""),
    ]
    write_files(
        tmp_path, {f"{name}.geojson": body.encode() for name, body in files[1:]}
    )
    write_files(
        tmp_path, {f"{files[0][0]}.json.gz": gzip.compress(files[0][1].encode())}
    )
    rows = [dict(zip(schemas.LAYER_FILES_SCHEMA.names, file)) for file in files]
    whole_files_df = create_literal_table(spark, schemas.LAYER_FILES_SCHEMA, rows)
    pages_df = read_layer_files(spark, str(tmp_path), page_size=2000)
    assert pages_df.count() > 2 * len(files)

    assert_rows(*(layer_rings(parse_layers(df)) for df in (pages_df, whole_files_df)))
    paged, unpaged = (
        Geography.of(spark, layer_files=df) for df in (pages_df, whole_files_df)
    )
    assert_rows(paged.layer_digests(), unpaged.layer_digests())
    assert_rows(paged.unusable_layers(), unpaged.unusable_layers())
    assert collect_sorted_rows(
        read_layer_files(spark, f"{tmp_path}/no b*"), "layer"
    ) == [("no bytes",)]
    with pytest.raises(FileNotFoundError):
        read_layer_files(spark, f"{tmp_path}/absent.geojson")


def test_polygons_on_different_pages_form_one_layer(spark, tmp_path):
    adjacent_plot = plot(0)
    adjacent_plot["geometry"]["coordinates"] = [[[1, 1], [0, 1], [1, 0], [1, 1]]]
    layer = {
        "features": [*map(plot, range(50)), adjacent_plot],
        "type": "FeatureCollection",
    }
    (tmp_path / "plots.geojson").write_text(json.dumps(layer, indent=400))
    locations = {
        "on the seam": (0.5, 0.5),
        "inside": (0.2, 49.2),
        "on the rim": (0.5, 1.5),
    }
    input_dir = write_table(
        tmp_path,
        "stations",
        [station(code, *coords) for code, coords in locations.items()],
    )
    selected_df = select_by_projected_layer(
        spark, input_dir, files=f"{tmp_path}/plots.geojson"
    )
    assert (tmp_path / "plots.geojson").stat().st_size > 2 * PAGE_SIZE
    assert collect_sorted_rows(selected_df, "station_code") == [
        ("inside",),
        ("on the seam",),
    ]
