"""Tests for rival rankings against all-pairs Jaccard similarity, with high-volume agencies."""

import random

import pytest

from sojourn.plans.demand import rivals
from tests.comparing import assert_same_rows
from tests.made_up import make_df


@pytest.mark.parametrize("agencies, min_shared", [(1, 2), (3, 1), (3, 2), (70, 30)])
def test_similarity_includes_agencies_excluded_from_pair_generation(
    large_data_spark, monkeypatch, agencies, min_shared
):
    monkeypatch.setattr(rivals, "AGENCY_HOTELS", 15)
    rng = random.Random(agencies)
    guests_by_hotel = {
        hotel: {user for user in range(agencies) if rng.random() < 0.7}
        | set(rng.sample(range(100, 160), rng.randint(1, 9)))
        for hotel in range(60)
    }
    expected = []
    for hotel, guests in guests_by_hotel.items():
        ranked_rivals = sorted(
            (
                -len(guests & rival_guests) / len(guests | rival_guests),
                rival,
                len(guests & rival_guests),
            )
            for rival, rival_guests in guests_by_hotel.items()
            if rival != hotel and len(guests & rival_guests) >= min_shared
        )
        expected += [
            (hotel, rank, r, n, -s)
            for rank, (s, r, n) in enumerate(ranked_rivals[:3], 1)
        ]
    pairs = [
        (user, hotel) for hotel, guests in guests_by_hotel.items() for user in guests
    ]
    bookings_df = make_df(large_data_spark, "user_id bigint, hotel_id bigint", pairs)
    assert_same_rows(rivals.find_closest_rivals(bookings_df, 3, min_shared), expected)
