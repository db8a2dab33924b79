"""Input discovery and safe output publishing through Spark's Hadoop FileSystem API."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from datetime import UTC, datetime

from pyspark.sql import SparkSession

InputPaths = str | Sequence[str]

_SUCCESS_MARKER = "_SUCCESS"

# While an output is being replaced, the previous version is backed up in the same directory with this prefix.
_BACKUP_PREFIX = "_replacing."
_MAX_SWAP_ATTEMPTS = 3


def _get_hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def name_of(path: str) -> str:
    return posixpath.basename(path.rstrip("/"))


def parent_of(path: str) -> str:
    return posixpath.dirname(path.rstrip("/"))


def with_suffix(path: str, suffix: str) -> str:
    """Return the path with `suffix` appended to its base name, before any extension."""
    stem, extension = posixpath.splitext(path.rstrip("/"))
    return stem + suffix + extension


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    if ":/" in path:
        return path
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists, first restoring its backup if an interrupted replacement left it missing."""
    if _path_exists(spark, path):
        return True
    if _path_exists(spark, _get_backup_path(path)):
        with suppress(OSError):
            move(spark, _get_backup_path(path), path)
    return _path_exists(spark, path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise `FileNotFoundError` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")
    return path


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, excluding those that Spark treats as hidden."""
    for backup_path in _glob(spark, _get_backup_path(pattern)):
        require_path(
            spark,
            join(
                parent_of(backup_path),
                name_of(backup_path).removeprefix(_BACKUP_PREFIX),
            ),
        )
    return [
        path
        for path in _glob(spark, pattern)
        if not name_of(path).startswith(("_", "."))
    ]


def expand_inputs(
    spark: SparkSession, inputs: InputPaths, extension: str, *table_extensions: str
) -> list[str]:
    """Expand files, directories and glob patterns into a list of input paths.

    A directory expands to its top-level entries ending in `extension`. It is treated as a single table instead if
    it has a `_SUCCESS` marker or its own name ends in `extension` or one of `table_extensions`.
    A pattern may match nothing, but a missing file or an empty overall result raises an error.
    """
    paths = []
    for entry in [inputs] if isinstance(inputs, str) else inputs:
        if any(wildcard in entry for wildcard in "*?[{"):
            paths += matches(spark, entry)
            continue
        fs, hadoop_path = _get_fs_and_path(spark, require_path(spark, entry))
        is_table = entry.rstrip("/").endswith(
            (extension, *table_extensions)
        ) or not fs.isDirectory(hadoop_path)
        if is_table or exists(spark, join(entry, _SUCCESS_MARKER)):
            paths.append(entry)
        else:
            paths += matches(spark, join(entry, f"*{extension}"))
    if not paths:
        raise ValueError(f"No {extension} input found in {inputs!r}")
    return paths


@contextmanager
def blaming(path: str) -> Iterator[None]:
    """Prefix the message of any `ValueError` raised in the block with the file path."""
    try:
        yield
    except ValueError as exc:
        raise ValueError(f"{path}: {exc}") from exc


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, destination = _get_fs_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"Already exists: {target}")
    fs.mkdirs(destination.getParent())
    if not fs.rename(_get_hadoop_fs_class(spark, "Path")(source), destination):
        raise OSError(f"Could not move {source} to {target}")


class TempDirectory:
    """A uniquely named temporary directory. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join(parent, f"{label}-{uuid.uuid4().hex}")
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)


@contextmanager
def publishing(spark: SparkSession, target: str, replace: bool = True) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to `target` only if the block succeeds.

    Readers never see partial output, and a failed run leaves the previous output in place. The previous output is
    backed up under a known name during the swap, so the next access can restore it if the job is killed mid-swap.
    """
    staging_dir = TempDirectory(spark, parent_of(target), "_staging")
    try:
        staged = join(staging_dir.path, name_of(target))
        yield staged
        fs, hadoop_path = _get_fs_and_path(spark, staged)
        is_directory = fs.isDirectory(hadoop_path)
        if is_directory:
            fs.createNewFile(hadoop_path.suffix(f"/{_SUCCESS_MARKER}"))
        if replace and exists(spark, target):
            _archive_backup(spark, target)
            (_replace_directory if is_directory else _replace_file)(
                spark, staged, target
            )
            _archive_backup(spark, target)
        elif exists(spark, target):
            raise FileExistsError(f"Already exists: {target}")
        else:
            move(spark, staged, target)
    finally:
        staging_dir.remove()


def _get_backup_path(target: str) -> str:
    return join(parent_of(target), _BACKUP_PREFIX + name_of(target))


def _archive_backup(spark: SparkSession, target: str) -> None:
    """Move the backup of a replaced output to `_replaced`. Retention is left to the data owner."""
    if _path_exists(spark, _get_backup_path(target)):
        archive_path = join(
            parent_of(target),
            "_replaced",
            f"{name_of(target)}.{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
        )
        move(spark, _get_backup_path(target), archive_path)


def _replace_directory(spark: SparkSession, staged: str, target: str) -> None:
    """Swap in the staged directory, retrying if a concurrent reader restores the backup between the two renames."""
    if matches(spark, join(target, "*")) and not exists(
        spark, join(target, _SUCCESS_MARKER)
    ):
        raise FileExistsError(
            f"Refusing to replace {target}: it is not the output of an earlier run"
        )
    for _ in range(_MAX_SWAP_ATTEMPTS):
        move(spark, target, _get_backup_path(target))
        with suppress(FileExistsError):
            return move(spark, staged, target)
    raise OSError(f"Readers kept restoring {target} while it was being replaced")


def _replace_file(spark: SparkSession, staged: str, target: str) -> None:
    """Overwrite the target file. It is backed up by copy rather than rename, so polling readers always find a file."""
    fs, destination = _get_fs_and_path(spark, target)
    if fs.isDirectory(destination):
        raise FileExistsError(f"Refusing to replace the folder {target} by a file")
    backup_path = _get_hadoop_fs_class(spark, "Path")(_get_backup_path(target))
    _get_hadoop_fs_class(spark, "FileUtil").copy(
        fs, destination, fs, backup_path, False, fs.getConf()
    )
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_fs_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(
        _get_hadoop_fs_class(spark, "Path")(staged), destination, options
    )


def concatenate(
    spark: SparkSession,
    path: str,
    head: str,
    parts: Sequence[str],
    tail: str,
    skip: int,
) -> None:
    """Publish a single file containing `head`, the concatenated parts minus the first `skip` bytes, and `tail`.

    Part files are streamed through a small buffer, so memory use does not depend on their size.
    """
    with publishing(spark, path) as staged:
        fs, hadoop_path = _get_fs_and_path(spark, staged)
        with closing(fs.create(hadoop_path)) as output:
            output.write(head.encode())
            for part in parts:
                part_fs, part_path = _get_fs_and_path(spark, part)
                with closing(part_fs.open(part_path)) as stream:
                    skip -= len(stream.readNBytes(skip))
                    stream.transferTo(output)
            output.write(tail.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, require_path(spark, path))
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    write_bytes(spark, path, text.encode(), replace)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, replace: bool = True
) -> None:
    """Publish a small file."""
    with publishing(spark, path, replace) as staged:
        fs, hadoop_path = _get_fs_and_path(spark, staged)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(content)
