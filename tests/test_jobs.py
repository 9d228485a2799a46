"""Tests for the three pipeline stages from raw dump to search index, including failures and restarts."""

import json
import random
from pathlib import Path

import pytest

from larder import cli
from larder.jobs.archives import unify_archive
from larder.jobs.search_index import build_search_index
from larder.sources import manifest
from larder.sources.tables import create_small_table

# Synthetic dump. Food 1 has two records (the first with a blank description) and two protein values.
REQUIRED_FILES = {
    "food.csv": 'description,fdc_id,data_type\n ,1,foundation\n"Soup, ""hot""",1,brand\nMilk,2.0,branded\nTea,3,\n',
    "nutrient.csv": "id,name,unit_name,nutrient_nbr,number\n7,Protein,G,x,003\n8,Energy,KCAL,y,\n",
    "food_nutrient.csv": "fdc_id,nutrient_id,amount,derivation_id\n1,7,trace,\n1,7,4,1\n1,7,9,\n2,7,8,\n4,8,50,\n",
}
OPTIONAL_FILES = {
    "branded_food.csv": "fdc_id,gtin_upc,serving_size,serving_size_unit,ingredients\n2,0012,250,ml,NA\n",
    "food_nutrient_derivation.csv": "id,code,source_id\n1,A,5\n",
    "food_nutrient_source.csv": "id,code,description\n5,05,Laboratory\n",
}


def write_dump(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).write_text(text)
    return str(folder)


def read_json(folder, name):
    return json.loads(Path(folder, name).read_text())


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")
    cli.main(
        [
            "rebuild",
            write_dump(root / "dump", REQUIRED_FILES | OPTIONAL_FILES),
            str(root),
        ]
    )
    return str(root)


def test_cli_commands_print_expected_output(spark, built, small_dir, capsys):
    for command, expected in [
        (["search", built, "soups"], 'Soup, "hot"'),
        (["cards", built, "so"], "4.00 g"),
        (["item", built, "2"], "per_100ml"),
        (["browse", built, "--min-protein", "4"], "Soup"),
        (["top", built, "Protein (G)", "--basis", "per_100ml"], "Milk"),
        (["density", built], "protein_per_100kcal"),
        (["distribution", built, "Energy (KCAL)"], "50.0"),
        (["correlation", built], "label_a"),
        (["query", "type_counts", small_dir], "Branded"),
    ]:
        cli.main(command)
        assert expected in capsys.readouterr().out
    with pytest.raises(SystemExit, match="manifest.json"):
        cli.main(["index", f"{built}/nowhere"])
