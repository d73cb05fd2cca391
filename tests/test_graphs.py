"""Tests for graph jobs on difficult topologies: long chains, cycles, ladders and hubs."""

import random

import pytest

from fleetframe.sources import scratch
from tests.builders import make_capture, image, inspection, write_data_dir
from tests.compare import assert_matches_model
from tests.model.fleet import Fleet
from tests.settings import get_configured_jobs

CHAIN_LENGTH = 300


def shuffled_names(seed, size):
    names = [f"n{n:03}" for n in range(size)]
    random.Random(seed).shuffle(names)
    return names


def parent_maps():
    names = shuffled_names(1, CHAIN_LENGTH)
    chain = dict(zip(names, ["", *names]))
    rng = random.Random(2)
    yield "rooted", chain
    yield "broken", chain | {names[0]: "gone"}
    yield "tail-into-loop", chain | {names[0]: names[6]}
    yield "loop-of-eight", dict(zip(names[:8], [names[7], *names]))
    yield "own-parent", {"a": "a", "b": "a"}
    yield "random", {name: rng.choice(["", *names[:40]]) for name in names[:40]}


def dependency_maps():
    names = shuffled_names(3, CHAIN_LENGTH)
    chain = {name: names[n - 1 : n] if n else [] for n, name in enumerate(names)}
    rng = random.Random(4)
    yield "chain", chain
    yield "chain-into-loop", chain | {names[0]: [names[4]]}
    yield "ladder", {name: names[max(n - 2, 0) : n] for n, name in enumerate(names)}
    yield "hub", {name: [names[0]] for name in names[1:60]} | {
        names[0]: names[60:65]
    } | dict.fromkeys(names[60:65], [])
    yield "acyclic", {
        name: rng.sample(names[:n], min(n, rng.randrange(3)))
        for n, name in enumerate(names[:30])
    }
    yield "tangled", {
        name: rng.sample(names[:30], rng.randrange(3)) for name in names[:30]
    }


@pytest.fixture(scope="module")
def shapes(tmp_path_factory):
    rng = random.Random(5)
    captures = []
    for host, parents in parent_maps():
        images = [
            image(name, parent, [f"t{name}"] * (rng.random() < 0.02))
            for name, parent in parents.items()
        ]
        captures.append(make_capture("image_list", "list", images, host=host))
        captures.append(
            make_capture(
                "container_inspect",
                "user",
                inspection("user", Image=rng.choice(list(parents))),
                host=host,
            )
        )
    for host, dependency_map in dependency_maps():
        for name, dependencies in dependency_map.items():
            volumes = {"/v": f"/{name}"} if rng.random() < 0.1 else {}
            volumes_from = [
                dependency + (":ro" if rng.random() < 0.05 else "")
                for dependency in dependencies
            ]
            doc = inspection(
                name,
                HostConfig={"VolumesFrom": volumes_from},
                Volumes=volumes,
                VolumesRW={"/v": True},
            )
            captures.append(make_capture("container_inspect", name, doc, host=host))
    return Fleet(write_data_dir(tmp_path_factory.mktemp("shapes"), captures=captures))


@pytest.fixture
def passes(monkeypatch):
    """Return a callable that reports how many iterations the iterative jobs have run so far."""
    labels = []
    original_new_folder = scratch.new_folder

    def spy_new_folder(session, label):
        labels.append(label)
        return original_new_folder(session, label)

    monkeypatch.setattr(scratch, "new_folder", spy_new_folder)
    return lambda: labels.count("iteration")


@pytest.mark.parametrize(
    "name",
    [
        "image_ancestry",
        "image_prune_plan",
        "base_image_impact",
        "link_groups",
        "link_start_order",
        "inherited_mounts",
    ],
)
def test_long_chains_converge_in_logarithmic_iterations(spark, shapes, name, passes):
    assert_matches_model(
        name, get_configured_jobs()[name](spark, shapes.data_dir), shapes
    )
    assert 0 < passes() <= CHAIN_LENGTH.bit_length() + 4
