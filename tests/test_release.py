"""A release is found whole or not at all."""

from __future__ import annotations

import tempfile

import pytest

from transitlens.plans import release
from transitlens.sources import tables


def _rows(outputs):
    return {name: sorted(map(str, rows.collect())) for name, rows in outputs.items()}


def test_readers_keep_the_old_release_until_the_new_one_is_whole(spark, odd_dir, monkeypatch):
    folder = tempfile.mkdtemp(prefix="release-")
    stops, routes = tables.read_network(spark, odd_dir)
    assert release.read_release(spark, folder) == {}
    manifest = {r.output: r.row_count for r in release.publish_release(stops, routes, folder).collect()}
    old = _rows(release.read_release(spark, folder))
    assert manifest == {name: len(rows) for name, rows in old.items()}
    assert set(manifest) == {"connectivity", "bus_frequency", "report", "chart", "map_nodes", "map_edges"}
    assert manifest["connectivity"] == manifest["chart"] == stops.count()

    write, done = release._write_whole, []

    def stop_at_fourth(rows, path):
        if len(done) == 3:
            raise RuntimeError("stopped")
        done.append(path)
        return write(rows, path)

    monkeypatch.setattr(release, "_write_whole", stop_at_fourth)
    with pytest.raises(RuntimeError, match="stopped"):
        release.publish_release(stops, routes.limit(5), folder)
    assert _rows(release.read_release(spark, folder)) == old

    monkeypatch.setattr(release, "_write_whole", write)
    fewer = {r.output: r.row_count for r in release.publish_release(stops, routes.limit(0), folder).collect()}
    new = release.read_release(spark, folder)
    assert fewer["map_edges"] == fewer["bus_frequency"] == new["map_edges"].count() == 0
    assert new["connectivity"].count() == stops.count()
