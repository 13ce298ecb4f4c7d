"""Tests for parsing synthetic addresses into postal components."""

from leasewatch.plans.standardization import standardize_addresses
from leasewatch.queries import inference
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.rows import make_df

ADDRESS_PART_COLUMNS = (
    "building house_number number_suffix street_type street_name postcode town".split()
)

CASES = {
    "12, rue des Lilas 75011 Paris": "|12||RUE|DES LILAS|75011|PARIS",
    "Bâtiment 2 8bis allée d'Été 01000 Aÿ-le-Haut": "BATIMENT 2|8|BIS|ALLEE|D ETE|01000|AY LE HAUT",
    "Hall <C> & D 3 bd. Foch 69001 Lyon Cedex 3": "HALL C D|3||BOULEVARD|FOCH|69001|LYON",
    "5 allée Verte 5 allée Verte 44000 Nantes": "|5||ALLEE|VERTE|44000|NANTES",
    "8 avnue du 8 Mai 1945 92130 Issy Garage 27": "|8||AVENUE|DU 8 MAI 1945|92130|ISSY",
    "Cour d'honneur 4 quaiVert Cave 2": "COUR D HONNEUR|4||QUAI|VERT||",
    "Résidence Azur place Neuve 06000": "RESIDENCE AZUR|||PLACE|NEUVE|06000|",
    "7 Les Granges 39000 Lons": "|7|||LES GRANGES|39000|LONS",
    "12 rue des Lilas Bâtiment B 75011 Paris": "BATIMENT B|12||RUE|DES LILAS|75011|PARIS",
    "12 rue des Lilas BP 45 75011 Paris": "|12||RUE|DES LILAS|75011|PARIS",
    "BP 45 12 rue des Lilas 75011 Paris": "|12||RUE|DES LILAS|75011|PARIS",
    "12 rue des Lilas 75011 Paris Bâtiment B": "BATIMENT B|12||RUE|DES LILAS|75011|PARIS",
    "12 rue des Lilas 75011 Paris Hall 2 Cave 3": "HALL 2|12||RUE|DES LILAS|75011|PARIS",
    "12-14 rue des Lilas 75011 Paris": "|12-14||RUE|DES LILAS|75011|PARIS",
    "2ème étage 12 rue des Lilas 75011 Paris": "2EME ETAGE|12||RUE|DES LILAS|75011|PARIS",
    "12 rue du 1er Mai 2ème étage 75011 Paris": "2EME ETAGE|12||RUE|DU 1ER MAI|75011|PARIS",
    "Résidence Les 3 Chênes 12 rue Haute": "RESIDENCE LES 3 CHENES|12||RUE|HAUTE||",
    "Résidence 4 Vents 12 bis av Foch": "RESIDENCE 4 VENTS|12|BIS|AVENUE|FOCH||",
    "place du 8 Mai 13008 Marseille": "|||PLACE|DU 8 MAI|13008|MARSEILLE",
    "4 plage du Prado 13008 Marseille": "|4||PLAGE|DU PRADO|13008|MARSEILLE",
    "4 cour Saint-Émilion 75012 Paris": "|4||COUR|SAINT EMILION|75012|PARIS",
    "1 rond-point Foch Tour B": "TOUR B|1||ROND POINT|FOCH||",
    "9 rue de la Tour 84240 La Tour-d'Aigues": "|9||RUE|DE LA TOUR|84240|LA TOUR D AIGUES",
    "n° 12/14, rue Haute B.P. 45012 F-75011 Paris": "|12-14||RUE|HAUTE|75011|PARIS",
    "12 rue Haute Bât. C Esc. 2 Appt B14 75011 Paris": "BAT C ESC 2|12||RUE|HAUTE|75011|PARIS",
    "12 rue Haute 3e étage 75011 Paris France": "3 E ETAGE|12||RUE|HAUTE|75011|PARIS",
    "12 rue Haute RDC 75011 Paris 11ème": "RDC|12||RUE|HAUTE|75011|PARIS",
    "3 rue de la Porte 97200 Fort-de-France": "|3||RUE|DE LA PORTE|97200|FORT DE FRANCE",
    "12 rue Haute 3 place Neuve 75011 Paris": "|12||RUE|HAUTE|75011|PARIS",
    "ZI Nord 40 route nationale 7 26000 Valence": "ZI NORD|40||ROUTE|NATIONALE 7|26000|VALENCE",
    "Chez M. Roux 7 Grande Rue 25000 Besançon": "CHEZ M ROUX|7|||GRANDE RUE|25000|BESANCON",
    "5 rue des 4 Chemins 93300 Aubervilliers": "|5||RUE|DES 4 CHEMINS|93300|AUBERVILLIERS",
    "Appartement 4 12 rue Haute 75011 Paris": "APPARTEMENT 4|12||RUE|HAUTE|75011|PARIS",
    "茶屋": "茶屋||||||",
    " ": "||||||",
}


def run_standardization(spark, addresses):
    rows = [(1, str(index), address) for index, address in enumerate(addresses)]
    return standardize_addresses(
        make_df(spark, "portfolio_id bigint, mandate_id string, address string", rows)
    )


def test_parses_address_components(spark):
    rows = collect_rows(
        run_standardization(spark, CASES).select("address", *ADDRESS_PART_COLUMNS)
    )
    assert {row[0]: "|".join(part or "" for part in row[1:]) for row in rows} == CASES


def test_postal_lines_exclude_units_even_with_thousands_of_lots(spark):
    lots = " ".join(f"Lot {number} cour" for number in range(3000))
    row = run_standardization(
        spark, [f"Tour B 3 ter av Foch BP 45 69001 Lyon cedex 3 {lots}"]
    ).first()
    assert row.postal_lines == [
        "TOUR B",
        "3 TER AVENUE FOCH",
        "BP 45",
        "69001 LYON CEDEX 3",
    ]
    assert row.units == [f"LOT {number}" for number in range(3000)]


def test_town_is_corrected_only_to_similar_majority_spelling(spark):
    towns = ["44000 Nantes"] * 3 + [
        "44000 Nantse",
        "44000 Nante",
        "39000 Lons",
        "39000 Lens",
    ]
    result = run_standardization(spark, [f"1 rue Haute {town}" for town in towns])
    unchanged = [(town, False) for town in ["NANTES"] * 3 + ["NANTSE", "LONS", "LENS"]]
    assert_same_rows(
        result.select("town", "town_corrected"), [*unchanged, ("NANTES", True)]
    )


def test_preserves_all_addresses_and_meets_parse_rate_threshold(spark, data_dir):
    result = inference.address_standardization(spark, data_dir)
    address_book = run_sql(data_dir, "address_book_corrected")
    assert_same_rows(result.select(address_book.column_names), address_book)
    assert (
        result.dropna(subset=["house_number", "street_type"]).count()
        > 0.995 * address_book.num_rows
    )
    assert result.filter("address RLIKE '[0-9]{5} ' AND NOT deliverable").count() == 0
