"""Test entity resolution and document chains against brute-force results over the staged rows."""

import random
import re
from itertools import combinations

from ledgerstar.plans.entities.accounts import (
    duplicate_account_groups,
    resolve_final_payers,
    similar_account_names,
)
from ledgerstar.plans.entities.documents import LINK_COLUMNS, document_chains
from ledgerstar.sources.literals import create_literal_df
from tests.support import (
    compute_expected_components,
    collect_sorted,
    fetch_sql_records,
    write_source,
)


def test_resolves_payers_at_any_depth_and_detects_cycles(spark):
    chain = [(f"c{n:03d}", f"c{max(n - 1, 0):03d}") for n in range(130)]
    cycle = [
        ("ring1", "ring2"),
        ("ring2", "ring3"),
        ("ring3", "ring1"),
        ("tail", "ring1"),
    ]
    edge_cases = [("lost", "c000 "), ("via", "lost"), ("own", None)]
    payers_df = resolve_final_payers(
        create_literal_df(
            spark, chain + cycle + edge_cases, "ct_num string, ct_numpayeur string"
        )
    )
    assert collect_sorted(payers_df) == [
        *((f"c{n:03d}", "c000", n, "resolved") for n in range(130)),
        ("lost", "lost", 0, "dangling"),
        ("own", "own", 0, "resolved"),
        *((name, None, None, "loop") for name in ("ring1", "ring2", "ring3", "tail")),
        ("via", "lost", 1, "dangling"),
    ]


def test_account_groups_match_brute_force_components(spark, tmp_path):
    # Synthetic identifiers in several formats; all zeros is a placeholder, and short identifiers are invalid.
    rng = random.Random(6)
    accounts = [
        {
            "ct_num": rng.choice([None, *(f"C{number}" for number in range(300))]),
            "ct_siret": rng.choice(
                ["{:014d}", "000 000 {:08d}", "{:013d}", "NA"]
            ).format(rng.randrange(80)),
            "ct_telephone": rng.choice(["{:010d}", "00.00.{:06d}", "{}", ""]).format(
                rng.randrange(80)
            ),
        }
        for _ in range(300)
    ]
    source = write_source(tmp_path, f_comptet=accounts)
    keys = {}
    for account in fetch_sql_records("first_accounts", source):
        ids = {
            length: re.sub("[^0-9]", "", account[c] or "")
            for c, length in (("ct_siret", 14), ("ct_telephone", 10))
        }
        keys[account["row_no"], account["ct_num"]] = {
            d for length, d in ids.items() if len(d) == length and int(d)
        }
    expected = sorted(
        (code, min(group)[1], len(group))
        for group in compute_expected_components(keys)
        for _, code in group
    )
    assert max(size for _, _, size in expected) > 5
    assert collect_sorted(duplicate_account_groups(spark, source)) == expected


def test_document_chains_match_brute_force_components(spark, awkward_source):
    lines = {
        row["dl_no"]: row
        for row in fetch_sql_records("first_lines", awkward_source)
        if row["do_domaine"] in (0, 1)
    }
    keys = {
        n: {
            (link, row["do_domaine"], row[link].strip())
            for link in LINK_COLUMNS
            if row[link]
        }
        for n, row in lines.items()
    }
    expected = sorted(
        (
            min(chain),
            lines[min(chain)]["do_domaine"],
            len(chain),
            *(
                len({key for n in chain for key in keys[n] if key[0] == link})
                for link in LINK_COLUMNS
            ),
            sum(lines[n]["value"] or 0 for n in chain),
        )
        for chain in compute_expected_components(keys)
    )
    assert collect_sorted(document_chains(spark, awkward_source)) == expected


def test_similar_names_match_pairwise_jaccard_similarity(spark, medium_source):
    trigrams = {}
    for account in fetch_sql_records("first_accounts", medium_source):
        name = re.sub(r"[\W_]+", " ", (account["ct_intitule"] or "").upper()).strip()
        if len(name) >= 3:
            trigrams[account["ct_num"]] = {
                name[start : start + 3] for start in range(len(name) - 2)
            }
    scored_pairs = {
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(trigrams.items()), 2)
    }
    expected = {pair for pair in scored_pairs if pair[2] >= 0.7}

    actual = [
        tuple(row) for row in similar_account_names(spark, medium_source).collect()
    ]
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
