import pytest

from feedrank.cli import discover_jobs, main
from feedrank.sources.publishing import Warehouse


def test_passes_options_to_job_and_saves_result(odd_dir, folder, capsys):
    main(
        [
            "age_histogram",
            "--data-dir",
            odd_dir,
            "--bins",
            "4",
            "--save",
            (folder / "ages").path,
        ]
    )
    assert Warehouse(folder).read("ages").count() == 4
    assert "bin_start" in capsys.readouterr().out


def test_reads_target_and_table_names_from_command_line(odd_dir, folder):
    main(
        [
            "publish_serving_tables",
            "--data-dir",
            odd_dir,
            "--target",
            folder.path,
            "--names",
            "u",
            "p",
            "l",
        ]
    )
    assert folder.names() == ["l", "p", "u"]


def test_missing_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        main(["likes_table"])
    assert "--data-dir" in capsys.readouterr().err


def test_readme_lists_every_job(request):
    readme = (request.config.rootpath / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
