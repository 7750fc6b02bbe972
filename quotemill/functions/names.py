"""Object naming conventions for the data lake.

Downloads land at ``raw/{symbol}_{yyyyMMdd-HHmmss}.csv``. Their results are written to the folder
``processed/{stem}_output``, which is complete once it contains a ``_SUCCESS`` marker.
"""

from string import ascii_lowercase, ascii_uppercase

from quotemill.functions.clock import compact_time

SUCCESS_MARKER = "_SUCCESS"
REPORTS_FOLDER = "processed/_output_reports"

_DOWNLOAD_NAME = r"(?s)\Araw/(.+)_(?!0000)(\d{4})(\d\d)(\d\d)-([01]\d|2[0-3])([0-5]\d)([0-5]\d)\.csv\z"


def provider_symbol(ticker: str) -> str:
    """Normalize a user-entered ticker to the provider's format by uppercasing ASCII letters only."""
    return f"translate({ticker}, '{ascii_lowercase}', '{ascii_uppercase}')"


def download_name(ticker: str, downloaded_at: str) -> str:
    """Build the object name for a download of ``ticker``."""
    return f"concat('raw/', {ticker}, '_', {compact_time(downloaded_at)}, '.csv')"


def download_time(name: str) -> str:
    """Extract the timestamp from a download's object name, or null if the name or timestamp is invalid."""
    iso_text = f"regexp_replace({name}, r'{_DOWNLOAD_NAME}', '$2-$3-$4 $5:$6:$7')"
    return f"if({name} RLIKE r'{_DOWNLOAD_NAME}', try_cast({iso_text} AS timestamp_ntz), NULL)"


def download_symbol(name: str) -> str:
    """Extract the symbol verbatim from a download's object name, or null if ``download_time`` is null."""
    return f"nvl2({download_time(name)}, regexp_extract({name}, r'{_DOWNLOAD_NAME}', 1), NULL)"


def is_raw_csv(name: str) -> str:
    """Check whether an object is a CSV file under ``raw/``."""
    return f"(startswith({name}, 'raw/') AND endswith({name}, '.csv'))"


def is_ignored(name: str) -> str:
    """Check whether an object is an output or temporary file, which must never retrigger scoring."""
    return f"(contains({name}, '_output') OR contains({name}, 'temp'))"


def output_folder(name: str) -> str:
    """Build an object's output folder path. Only a leading ``raw/`` and a trailing ``.csv`` are stripped."""
    return rf"concat('processed/', regexp_replace({name}, r'\Araw/|\.csv\z', ''), '_output')"


def output_file(name: str) -> str:
    """Build an object's output CSV path. The hash disambiguates objects that share an output folder."""
    return (
        f"concat({output_folder(name)}, '/part-', lower(hex(xxhash64({name}))), '.csv')"
    )


def completion_marker(name: str) -> str:
    """Build the path of the marker file that signals the output for ``name`` is complete."""
    return f"concat({output_folder(name)}, '/{SUCCESS_MARKER}')"
