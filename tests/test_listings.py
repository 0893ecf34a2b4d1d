"""Test paginated listings against fake storage services that use the documented response formats."""

import json
import sys
import tracemalloc
from urllib.parse import parse_qsl, quote, unquote, urlsplit

import pytest
from pyspark import cloudpickle

from stockloom.jobs.media import MediaSource, scan_images
from stockloom.sources.listings import BlobListing, WebHdfsListing, create_paged_listing
from stockloom.sources.media_tree import list_files
from tests.support import NOW, create_df, collect_sorted_tuples
from tests.test_media import create_file_tree

PATHS = sorted(
    [
        "top.jpg",
        "bed/a & b/貓 1+1%.png",
        "bed-2/.x",
        "mat/_1.jpg",
        *(f"bed/{n}.jpg" for n in range(8)),
    ]
)

# The signature and user name are dummy test credentials.
CONTAINER_URL = "https://storage.example/pictures/my%20shop?sig=made-up"
NAME_NODE_URL = "https://storage.example:9871/webhdfs/v1/my%20shop?user.name=made-up"

# Pickle the fake services by value because workers cannot import the test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_blob_page(names, marker) -> bytes:
    def render_entry(name):
        name_xml = (
            f'<Name Encoded="true">{quote(name)}</Name>'
            if "&" in name
            else f"<Name>{name}</Name>"
        )
        properties_xml = f"<Last-Modified>{NOW:%a, %d %b %Y %T} GMT</Last-Modified><Content-Length>3</Content-Length>"
        if name.endswith("/"):
            return f"<BlobPrefix>{name_xml}</BlobPrefix>"
        return f"<Blob>{name_xml}<Properties>{properties_xml}</Properties></Blob>"

    blobs = "".join(map(render_entry, names))
    return f"<EnumerationResults><Blobs>{blobs}</Blobs><NextMarker>{marker}</NextMarker></EnumerationResults>".encode()


def list_names_after(prefix: str, start_after: str) -> list[str]:
    relative_paths = (
        path.removeprefix(prefix)
        for path in map("my shop/{}".format, PATHS)
        if path.startswith(prefix)
    )
    names = {"".join(path.partition("/")[:2]) for path in relative_paths}
    return sorted(
        (name for name in names if name.rstrip("/") > start_after),
        key=lambda name: name.rstrip("/"),
    )


def blob_service(url: str) -> bytes:
    params = dict(parse_qsl(urlsplit(url).query))
    if urlsplit(url).path != "/pictures" or params["sig"] != "made-up":
        raise FileNotFoundError(url)
    names = list_names_after(params["prefix"], params.get("marker", ""))
    page_size = int(params["maxresults"])
    marker = names[page_size - 1].rstrip("/") if names[page_size:] else ""
    return make_blob_page(
        [params["prefix"] + name for name in names[:page_size]], marker
    )


def name_node(url: str) -> bytes:
    params = dict(parse_qsl(urlsplit(url).query))
    names = list_names_after(
        unquote(urlsplit(url).path).removeprefix("/webhdfs/v1/"),
        params.get("startAfter", ""),
    )
    if not names or params["user.name"] != "made-up":
        raise FileNotFoundError(url)
    metadata = {"length": 3, "modificationTime": int(NOW.timestamp() * 1000)}
    entry_types = {
        name.rstrip("/"): "DIRECTORY" if "/" in name else "FILE" for name in names
    }
    entries = [
        metadata | {"pathSuffix": name, "type": entry_type}
        for name, entry_type in entry_types.items()
    ]
    page = {
        "partialListing": {"FileStatuses": {"FileStatus": entries[:3]}},
        "remainingEntries": len(entries[3:]),
    }
    return json.dumps({"DirectoryListing": page}).encode()


@pytest.mark.parametrize(
    "listing",
    [
        BlobListing(CONTAINER_URL, 3, blob_service),
        WebHdfsListing(NAME_NODE_URL, name_node),
    ],
)
def test_lists_all_pages_with_and_without_folder_filter(spark, listing):
    assert collect_sorted_tuples(list_files(spark, listing)) == [
        (path, 3, NOW) for path in PATHS
    ]
    folders_df = create_df(spark, "name string", [("bed",), ("gone",)])
    assert collect_sorted_tuples(list_files(spark, listing, folders_df), "path") == [
        (path,) for path in PATHS if path.startswith("bed/")
    ]
    assert type(create_paged_listing(listing.url)) is type(
        listing
    ) and "made-up" not in repr(listing)


def test_upload_tree_uses_paged_listing_and_reads_content_from_root(spark, tmp_path):
    root = create_file_tree(
        tmp_path, dict.fromkeys([*PATHS, "bed/not on any page.jpg"], b"abc")
    )
    listing = WebHdfsListing(NAME_NODE_URL, name_node)
    assert collect_sorted_tuples(scan_images(spark, root, listing), "path") == [
        (path,) for path in PATHS if "/" in path and "g" in path
    ]
    source = MediaSource.tree(spark, root, listing)
    assert collect_sorted_tuples(
        source.with_content(source.listing), "path", "content"
    ) == [(path, b"abc") for path in PATHS]


def test_missing_container_raises_even_with_folder_filter(spark):
    listing = BlobListing(
        CONTAINER_URL.replace("pictures", "other"), fetch=blob_service
    )
    with pytest.raises(NotADirectoryError):
        list_files(spark, listing, create_df(spark, "name string", [("bed",)]))


def test_memory_usage_does_not_grow_with_folder_size():
    def measure_peak_memory(num_pages: int) -> int:
        def fetch_page(url: str) -> bytes:
            page = int(dict(parse_qsl(urlsplit(url).query)).get("marker", 1))
            return make_blob_page(
                [f"{page}-{i}.jpg" for i in range(200)],
                page + 1 if page < num_pages else "",
            )

        tracemalloc.start()
        try:
            assert (
                sum(1 for _ in BlobListing(CONTAINER_URL, 200, fetch_page).entries(""))
                == 200 * num_pages
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(100) < 2 * measure_peak_memory(2)
