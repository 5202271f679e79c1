"""Two small daily deliveries of CSV files. All people and records are synthetic."""

from riskloom.sources.schemas import DATASETS


def delivery(
    members: list[str], visits: list[str], transactions: list[str]
) -> dict[str, str]:
    """Build a mapping of raw zone file paths to their CSV contents."""
    return {
        f"raw/{dataset.folder}/daily.csv": "\n".join(
            [",".join(dataset.raw_columns), *lines]
        )
        for dataset, lines in zip(DATASETS, (members, visits, transactions))
    }


# Member 1 scores 5 + 4 for a visit and 3 + 2 for a payment; member 2 scores 3 for a merchant.
MONDAY = delivery(
    members=[
        "1, Ann Lee ,40,female,alden,2020-05-01,,",
        "2,Bo Ray,70,M,Brill,2021-06-01,Active,Low",
    ],
    visits=[
        "10,1,2025-03-01,flu,20000,15000,north clinic,true,paid",
        "11,2,someday,,99999,,,1,",
    ],
    transactions=[
        "100,1,2025-02-27,rent,5000,card,Landlord,1",
        "101,2,2025-03-02,,9.5,,unknown,0",
    ],
)
MONDAY_SCORES = [(1, 14), (2, 3)]

# A correction moves payment 100 to new member 3 and to the next month. Member 2 isn't resent.
TUESDAY = delivery(
    members=[
        "1,Ann Lee,41,F,Alden,2020-05-01,,",
        "3,Cy Fox,30,O,Alden,2025-03-03,Active,High",
    ],
    visits=["12,1,2025-03-03,Flu,100,80,North Clinic,1,Paid"],
    transactions=["100,3,2025-03-03,Rent,5000,Card,Landlord,0"],
)
TUESDAY_SCORES = [(1, 4), (2, 3), (3, 3)]

# The only visit has no id, which fails a source test.
INVALID_DELIVERY = delivery(
    members=["1,Ann Lee,40,F,Alden,2020-05-01,,"],
    visits=[",1,2025-03-03,Flu,100,80,North Clinic,1,Paid"],
    transactions=[],
)
