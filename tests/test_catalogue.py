from roadstar import schema
from roadstar.plans.catalogue import create_tables


def test_tables_are_replaced_and_counters_default_to_zero(spark):
    create_tables(spark, "made_up_warehouse")
    spark.sql("INSERT INTO made_up_warehouse.fato_acidentes (id_fato, id_data, mortos) VALUES (1, 2, 3)")
    row = spark.table("made_up_warehouse.fato_acidentes").first()
    assert (row.id_fato, row.mortos, row.ilesos, row.total_vitimas, row.horario) == (1, 3, 0, 0, None)
    found = create_tables(spark, "made_up_warehouse").collect()
    assert spark.table("made_up_warehouse.fato_acidentes").count() == 0
    assert [(r.tabela, r.coluna, r.posicao) for r in found if r.tabela == "dim_data"][-1] == ("dim_data", "dia_semana", 7)
    assert {r.coluna for r in found if r.padrao == "0"} == {*schema.METRICS, "total_veiculos_envolvidos", "total_vitimas"}
    assert {r.coluna: r.tipo for r in found}["km"] == "decimal(10,2)" and {r.linhas for r in found} == {0} and len(found) == 38
    spark.sql("DROP DATABASE made_up_warehouse CASCADE")
