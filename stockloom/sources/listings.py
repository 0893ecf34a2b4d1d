"""Storage backends that let a task iterate over a directory without loading all of its entries into memory.

Directory paths are relative to the storage root and end with a slash. The root itself is the empty string.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from functools import cache
from http import HTTPStatus
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, unquote, urlencode, urlsplit
from urllib.request import urlopen
from xml.etree import ElementTree

from pyarrow import fs

_TIMEOUT_SECONDS = 60


class ListingEntry(NamedTuple):
    """A file or directory, identified by its path relative to the root."""

    path: str
    is_folder: bool
    size_bytes: int = 0
    modified_ns: int = 0


class Listing(ABC):
    """Base class for listing backends. Instances are sent to executors, so they must be picklable."""

    @abstractmethod
    def entries(self, folder: str) -> Iterator[ListingEntry]:
        """Yield the direct children of ``folder``.

        Raises ``FileNotFoundError`` or ``NotADirectoryError`` if it is missing or is not a directory.
        """

    def exists(self) -> bool:
        """Return whether the root exists and is a directory."""
        try:
            next(self.entries(""), None)
        except (FileNotFoundError, NotADirectoryError):
            return False
        return True


@dataclass(frozen=True)
class FileSystemListing(Listing):
    """Arrow file system listing. Locally mounted directories are streamed, but Arrow loads remote listings in full."""

    uri: str

    def exists(self) -> bool:
        file_system, base = _resolve_file_system(self.uri)
        return file_system.get_file_info(base).type == fs.FileType.Directory

    def entries(self, folder: str) -> Iterator[ListingEntry]:
        file_system, base = _resolve_file_system(self.uri)
        if isinstance(file_system, fs.LocalFileSystem):
            with os.scandir(f"{base}/{folder}".encode()) as dir_entries:
                for entry in dir_entries:
                    if entry.is_dir(follow_symlinks=False):
                        yield ListingEntry(f"{folder}{entry.name.decode()}/", True)
                    elif entry.is_file():
                        yield ListingEntry(
                            folder + entry.name.decode(),
                            False,
                            entry.stat().st_size,
                            entry.stat().st_mtime_ns,
                        )
            return
        for entry in file_system.get_file_info(fs.FileSelector(f"{base}/{folder}")):
            if entry.is_file:
                yield ListingEntry(
                    folder + entry.base_name, False, entry.size, entry.mtime_ns or 0
                )
            else:
                yield ListingEntry(f"{folder}{entry.base_name}/", True)


def fetch(url: str) -> bytes:
    """GET a URL and return the body. A 404 raises ``FileNotFoundError``; other errors are left to Spark task retries."""
    try:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.read()
    except HTTPError as exc:
        if exc.code == HTTPStatus.NOT_FOUND:
            raise FileNotFoundError(urlsplit(url).path) from None
        raise


@dataclass(frozen=True)
class BlobListing(Listing):
    """Paginated Azure Blob Storage listing: ``https://<host>/<container>/<folder>?<shared access signature>``."""

    url: str = field(repr=False)
    page_size: int = 5000
    fetch: Callable[[str], bytes] = fetch

    def entries(self, folder: str) -> Iterator[ListingEntry]:
        container, _, base = (
            f"{unquote(urlsplit(self.url).path).strip('/')}/".partition("/")
        )
        params = {
            "restype": "container",
            "comp": "list",
            "delimiter": "/",
            "prefix": base + folder,
        }
        while True:
            page = ElementTree.fromstring(
                self.fetch(
                    _build_url(self.url, container, **params, maxresults=self.page_size)
                )
            )
            for item in page.find("Blobs"):
                name = item.find("Name")
                path = (
                    unquote(name.text) if name.get("Encoded") == "true" else name.text
                ).removeprefix(base)
                if item.tag == "BlobPrefix":
                    yield ListingEntry(path, True)
                else:
                    modified_seconds = int(
                        parsedate_to_datetime(
                            item.findtext("Properties/Last-Modified")
                        ).timestamp()
                    )
                    yield ListingEntry(
                        path,
                        False,
                        int(item.findtext("Properties/Content-Length")),
                        modified_seconds * 10**9,
                    )
            if not (marker := page.findtext("NextMarker")):
                return
            params["marker"] = marker


@dataclass(frozen=True)
class WebHdfsListing(Listing):
    """HDFS in the name node's batches: ``https://<host>:<port>/webhdfs/v1/<folder>?<user or delegation token>``."""

    url: str = field(repr=False)
    fetch: Callable[[str], bytes] = fetch

    def entries(self, folder: str) -> Iterator[ListingEntry]:
        path = f"{unquote(urlsplit(self.url).path).strip('/')}/{folder}"
        params = {"op": "LISTSTATUS_BATCH"}
        while True:
            page = json.loads(self.fetch(_build_url(self.url, path, **params)))[
                "DirectoryListing"
            ]
            for item in page["partialListing"]["FileStatuses"]["FileStatus"]:
                params["startAfter"] = name = item["pathSuffix"]
                if not name:
                    raise NotADirectoryError(path)
                if item["type"] == "DIRECTORY":
                    yield ListingEntry(f"{folder}{name}/", True)
                elif item["type"] == "FILE":
                    yield ListingEntry(
                        folder + name,
                        False,
                        item["length"],
                        item["modificationTime"] * 10**6,
                    )
            if not page["remainingEntries"]:
                return


def create_paged_listing(url: str) -> Listing:
    """Create a WebHDFS or Azure Blob Storage listing, depending on the URL."""
    return (
        WebHdfsListing(url) if "/webhdfs/v1" in urlsplit(url).path else BlobListing(url)
    )


@cache
def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, base = fs.FileSystem.from_uri(uri)
    return file_system, base.rstrip("/")


def _build_url(url: str, path: str, **params: str | int) -> str:
    """Replace the URL's path and append query parameters, preserving any credentials in the query string."""
    parsed_url = urlsplit(url)
    query = "&".join(
        filter(None, [parsed_url.query, urlencode(params, quote_via=quote)])
    )
    return parsed_url._replace(path=f"/{quote(path)}", query=query).geturl()
