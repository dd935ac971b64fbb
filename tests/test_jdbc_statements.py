"""Statements of the JDBC upsert sink."""

from ledgerline.sinks.jdbc import delete_statement, qualified, upsert_statement


def test_postgresql_upsert_overwrites_every_non_key_column():
    sql = upsert_statement(qualified("transaction", "dw"), '"stage"', ["transactionID", "amount", "dbId"], ["transactionID", "dbId"])
    assert sql == (
        'INSERT INTO "dw"."transaction" ("transactionID", "amount", "dbId") SELECT "transactionID", "amount", "dbId" '
        'FROM "stage" ON CONFLICT ("transactionID", "dbId") DO UPDATE SET "amount" = EXCLUDED."amount"'
    )


def test_key_only_table_inserts_or_does_nothing():
    sql = upsert_statement('"t"', '"s"', ["id", "dbId"], ["id", "dbId"])
    assert sql.endswith('ON CONFLICT ("id", "dbId") DO NOTHING')


def test_merge_dialect_and_delete():
    sql = upsert_statement('"t"', '"s"', ["id", "v", "dbId"], ["id", "dbId"], dialect="merge")
    assert sql.startswith('MERGE INTO "t" t USING "s" s ON t."id" = s."id" AND t."dbId" = s."dbId"')
    assert 'WHEN MATCHED THEN UPDATE SET "v" = s."v"' in sql
    assert delete_statement('"t"', '"d"', ["id", "dbId"]) == (
        'DELETE FROM "t" t WHERE EXISTS (SELECT 1 FROM "d" s WHERE s."id" = t."id" AND s."dbId" = t."dbId")'
    )


def test_identifiers_are_escaped():
    assert qualified('we"ird', "s") == '"s"."we""ird"'
