"""Make this package importable on the Python workers of whatever cluster a session runs on."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGE = Path(__file__).resolve().parents[1]
_sent: set[str] = set()


def on_workers(df: DataFrame) -> DataFrame:
    """``df``, once its application's workers can import this package.

    Spark serves the archive from the driver to every executor, also to those that join later.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _sent:
        archive = Path(tempfile.mkdtemp(prefix="yearcast-package-")) / "yearcast_package.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(_PACKAGE.rglob("*.py")):
                out.write(file, file.relative_to(_PACKAGE.parent))
        context.addPyFile(str(archive))
        _sent.add(context.applicationId)
    return df
