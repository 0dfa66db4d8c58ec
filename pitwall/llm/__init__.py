"""Operations of a training-data pipeline over tables of texts, pages, chats and vectors."""
