"""Operations that prepare a text corpus for training: de-duplication, quality
and safety filters, text extraction, tokenisation."""
