"""Operations that turn a crawl into training data: filtering, near and exact copies,
decontamination, mixing, token counts and token files.

Every module holds one operation on DataFrames; ``queries`` applies them to the
tables of a folder.
"""
