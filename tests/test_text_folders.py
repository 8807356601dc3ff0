"""Text folders: hidden names, nested folders, charsets, and files without a folder."""

from sparkmine.sources.text_folders import read_text_folders


def test_folder_tree_becomes_labelled_documents(spark, tmp_path):
    files = {
        "loose.txt": "top", "sport/a.txt": "été\r\n", "sport/_b.txt": "", "sport/deep/er/.c": "x\ny",
        "two words/a.txt": " ß", "_draft/a.txt": "hidden folder",
    }
    for path, text in files.items():
        target = tmp_path / "tree" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode("iso-8859-1"))
    (tmp_path / "tree" / "empty").mkdir()
    got = {r.path: r for r in read_text_folders(spark, str(tmp_path / "tree"), "iso-8859-1").collect()}
    assert {path: r.text for path, r in got.items()} == files
    assert {path: r.label for path, r in got.items()} == {path: path.split("/")[0] if "/" in path else None for path in files}
    assert got["sport/a.txt"].size == 5 and got["loose.txt"].modified_at is not None
    assert read_text_folders(spark, f"file:{tmp_path}/tree/empty").count() == 0
    assert "�" in {r.path: r.text for r in read_text_folders(spark, str(tmp_path / "tree"), "utf-8").collect()}["sport/a.txt"]
