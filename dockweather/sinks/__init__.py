"""Writers: header-first CSV folders, the nested quality JSON, run manifests."""

from dockweather.sinks.csv import read_csv_export, write_csv
from dockweather.sinks.manifest import read_manifest, write_manifest
from dockweather.sinks.quality_json import quality_json, write_quality_json

__all__ = ["quality_json", "read_csv_export", "read_manifest", "write_csv", "write_manifest", "write_quality_json"]
