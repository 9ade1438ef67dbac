SELECT cnpj_basico, cnpj_ordem, cnpj_dv, cnpj FROM branches
