"""Reference implementations of the clustering and fuzzy matching jobs, using all-pairs comparison."""

import re
from collections import Counter, defaultdict

from tests.brute_force import records
from tests.brute_force.catalog import incoming, active_target_entries
from tests.support import read_table


def connected_components(nodes, linked_sets):
    """Map each node to its connected component, treating all nodes in a linked set as connected."""
    cluster_by_node = {node: {node} for node in nodes}
    for linked in linked_sets:
        merged = set().union(*(cluster_by_node[node] for node in linked))
        cluster_by_node |= dict.fromkeys(merged, merged)
    return cluster_by_node


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def record_clusters(folder):
    nodes = {
        (0, entry["id"]): entry["record"] for entry in active_target_entries(folder)
    }
    nodes |= {(1, record["rec_no"]): record for record in incoming(folder)}
    nodes_by_key = defaultdict(set)
    for node, record in nodes.items():
        for value in records.subfield_a_values(record, "020"):
            nodes_by_key[
                "isbn", re.match("[0-9X]*", value.replace("-", "").strip(" "))[0]
            ].add(node)
        for value in records.subfield_a_values(record, "035"):
            nodes_by_key["network", value.strip(" ")].add(node)
    origins = ("target", "incoming")
    for (origin_index, record_id), cluster in connected_components(
        nodes, [linked for (_, key), linked in nodes_by_key.items() if key]
    ).items():
        root = {"root_origin": origins[min(cluster)[0]], "root_id": min(cluster)[1]}
        yield {"origin": origins[origin_index], "id": record_id} | root | {
            "n_records": len(cluster)
        }


def patron_contact_clusters(folder):
    patrons = [
        patron
        for patron in read_table(folder, "patrons")
        if patron["patron_id"] is not None
    ]
    ids_by_contact = defaultdict(set)
    for patron in patrons:
        if email := (patron["email"] or "").strip(" ").lower():
            ids_by_contact["email", email].add(patron["patron_id"])
        if len(digits := re.findall("[0-9]", patron["phone"] or "")) >= 10:
            ids_by_contact["phone", *digits[:10]].add(patron["patron_id"])
    households = [linked for linked in ids_by_contact.values() if len(linked) <= 20]
    for patron_id, cluster in connected_components(
        {patron["patron_id"] for patron in patrons}, households
    ).items():
        yield {
            "patron_id": patron_id,
            "cluster_id": min(cluster),
            "n_patrons": len(cluster),
        }


def location_spelling_suggest(folder):
    entries = [
        entry
        for entry in read_table(folder, "lookups")
        if entry["kind"] == "location_map"
    ]
    keys = {entry["name"].upper() for entry in entries if entry["name"] is not None}
    location_counts = Counter(
        (holding["l_location"] or "").strip(" ").upper()
        for holding in read_table(folder, "holdings")
    )
    for location in set(location_counts) - keys - {""}:
        candidates = [
            (distance, key)
            for key in keys
            if (distance := edit_distance(location, key)) <= 2
        ]
        distance, suggestion = min(candidates, default=(None, None))
        yield {
            "location": location,
            "n_rows": location_counts[location],
            "suggestion": suggestion,
            "distance": distance,
        }


def patron_account_matches(folder):
    def normalize_name(*parts):
        return all(map(records.filled, parts)) and ",".join(
            part.strip(" ").lower() for part in parts
        )

    names_by_post_code = defaultdict(dict)
    for account in read_table(folder, "accounts"):
        for address in records.drop_nulls(account["addresses"]):
            if address["post_code"] and (
                full_name := normalize_name(
                    account["family_name"], account["first_given_name"]
                )
            ):
                names_by_post_code[address["post_code"]][account["id"]] = full_name
    for row_no, patron in {
        patron["row_no"]: patron for patron in read_table(folder, "patrons")
    }.items():
        if patron_name := normalize_name(patron["last_name"], patron["first_name"]):
            distances = [
                (edit_distance(patron_name, account_name), account_id)
                for account_id, account_name in names_by_post_code[
                    patron["postal_code"]
                ].items()
            ]
            if candidates := sorted(pair for pair in distances if pair[0] <= 1):
                yield {
                    "row_no": row_no,
                    "account_id": candidates[0][1],
                    "distance": candidates[0][0],
                    "n_candidates": len(candidates),
                }


def find_best_matches(left, right, threshold):
    """Map each left id to its highest Jaccard similarity and all right ids with that score, if it meets ``threshold``."""
    best_matches = {}
    for left_id, left_tokens in left.items():
        scores = {
            right_id: len(left_tokens & right_tokens) / len(left_tokens | right_tokens)
            for right_id, right_tokens in right.items()
            if left_tokens & right_tokens
        }
        if (max_score := max(scores.values(), default=0)) >= threshold:
            best_matches[left_id] = max_score, {
                right_id for right_id, score in scores.items() if score == max_score
            }
    return best_matches
