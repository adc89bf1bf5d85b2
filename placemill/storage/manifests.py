"""Manifest helpers for published outputs; see :mod:`placemill.storage.versions`."""

import json
import re
import sys

from pyspark import cloudpickle

# Pickle by value so tree listing tasks can use this module on executors without the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERSIONS_DIR = "_versions"
# Leading bytes of every manifest file.
MANIFEST_PREFIX = b'{"folders": ['
# Matches a version's data directory name. Valid as both a glob and a regular expression.
DATA_FOLDER_PATTERN = "data-" + "[0-9a-f]" * 32


def manifest_name(version: int) -> str:
    """Return the path of a version's manifest, relative to the output directory."""
    return f"{VERSIONS_DIR}/{version:010d}.json"


def is_manifest(file_name: str) -> bool:
    """Return whether a file in ``VERSIONS_DIR`` is named like a manifest. The latest sorts last."""
    return re.fullmatch(r"[0-9]{10}\.json", file_name) is not None


def get_hidden_result_paths(manifest: str) -> list[str]:
    """Return the relative paths of a version's main output, or [] if it is already visible."""
    content = json.loads(manifest)
    main_part = content["facts"].get("main")
    folders = [] if "shown" in content else content["folders"]
    return [f"{folder}/{main_part}" if main_part else folder for folder in folders]
