SELECT cnpj, root, mentions FROM listed
