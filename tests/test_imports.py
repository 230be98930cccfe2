"""The library imports on its own, without the entry points or the check folder."""

from __future__ import annotations

import os
import subprocess
import sys

import airepi

SCRIPT = """
import importlib, pkgutil, sys
import airepi
for info in pkgutil.walk_packages(airepi.__path__, prefix="airepi."):
    importlib.import_module(info.name)
print(*[name for name in sys.modules if name == "__spark_entry__" or name.split(".")[0] == "_checks"])
"""


def test_every_module_imports_without_entry_points():
    root = os.path.dirname(os.path.dirname(airepi.__file__))
    run = subprocess.run(
        [sys.executable, "-c", SCRIPT], cwd=root, env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True
    )
    assert run.returncode == 0, run.stderr
    assert run.stdout.strip() == ""
