"""Operations for preparing language-model training data at corpus scale.

Each module holds one operation as ``DataFrame -> DataFrame`` functions; ``queries`` applies them to a
folder of tables. Nothing outside this package depends on it.
"""
