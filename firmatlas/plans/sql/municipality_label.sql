SELECT cnpj, label FROM current_branches JOIN municipalities USING (siafi)
